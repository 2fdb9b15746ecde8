"""File size statistics and load volume forecasts."""

from pyspark.sql import DataFrame

from ironferry.operators.loads import SERIES
from ironferry.sql import sql
from ironferry.workspace import lookup_side

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

HALF_LIFE_DAYS = 14
MAX_WEIGHT = 10_000


def size_quantiles(files: DataFrame) -> DataFrame:
    """Estimate file size quantiles per company with mergeable sketches, separately for chunks and whole files."""
    return sql(
        f"""
        SELECT company, chunked, files, sizes[0] AS p50_bytes, sizes[1] AS p90_bytes, sizes[2] AS p99_bytes, max_bytes
        FROM (SELECT company, chunked, count(*) AS files, max(size_bytes) AS max_bytes,
                     percentile_approx(size_bytes, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS sizes
              FROM files GROUP BY ALL)""",
        files=files,
    )


def forecast_sizes(
    checked_loads: DataFrame, horizon_days: int = 7, min_train_loads: int = 5
) -> DataFrame:
    """Forecast load sizes for the last ``horizon_days`` from earlier complete, non-empty loads.

    A linear trend is fitted to each series by weighted least squares. Weights decay exponentially
    with age, so the fit adapts to sustained level shifts. The slope is damped by R-squared, which
    keeps a flat but noisy series flat. The fit needs only six sums per series; they use exact
    decimals, so the forecasts do not depend on aggregation order.
    """
    loads_with_day_offset = sql(
        f"SELECT *, datediff(run_date, (SELECT max(run_date) FROM verdicts)) + {horizon_days} AS x FROM verdicts",
        verdicts=checked_loads,
    )
    trends = sql(
        f"""
        WITH training AS (
            SELECT {SERIES}, x, CAST(total_size AS decimal(19, 0)) AS y,
                   CAST(1 + {MAX_WEIGHT} * pow(2, x / {HALF_LIFE_DAYS}) AS decimal(6, 0)) AS w
            FROM dated WHERE x <= 0 AND NOT partial_load AND total_size != 0),
        moments AS (
            SELECT {SERIES}, int(count(*)) AS train_loads, double(sum(w)) AS weight,
                   sum(w * x) / weight AS mean_x, sum(w * y) / weight AS mean_y,
                   sum(w * x * x) / weight - mean_x * mean_x AS var_x,
                   try_sum(try_multiply(w * y, y)) / weight - mean_y * mean_y AS var_y,
                   sum(w * x * y) / weight - mean_x * mean_y AS covariance
            FROM training GROUP BY {SERIES})
        SELECT {SERIES}, train_loads, mean_x, mean_y,
               IF(var_x > 1e-6 AND var_y > 0,
                  covariance / var_x * least(covariance * covariance / (var_x * var_y), 1), 0) AS slope
        FROM moments WHERE train_loads >= {min_train_loads}""",
        dated=loads_with_day_offset,
    )
    return sql(
        f"""SELECT folder, load_name, train_loads, total_size,
                   greatest(mean_y + slope * (x - mean_x), 0D) AS expected_size
            FROM dated JOIN trends USING ({SERIES}) WHERE x > 0""",
        dated=loads_with_day_offset,
        trends=lookup_side(trends),
    )
