import re
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import groupby
from types import SimpleNamespace

from tests.models.common import dirname, group_by, model, basename, real_date

NAME = re.compile(
    r"(([^-_]+)_([^-_]+)_([^-]+)_([0-9]{8})-[0-9]{6})(?:-([0-9]{1,6}))?\.tab"
)


def load_files(tables):
    for row in {row.file_path: row for row in tables.landed_files}.values():
        match = NAME.fullmatch(basename(row.file_path))
        folder = dirname(row.file_path)
        if match and basename(folder) == "processed" and real_date(match[5]):
            series = (folder, *match.group(2, 3, 4))
            chunk = match[6] and int(match[6])
            yield SimpleNamespace(
                **vars(row),
                series=series,
                load=match[1],
                day=real_date(match[5]),
                chunk=chunk,
            )


def evaluate_loads(tables):
    for series, series_files in group_by(
        load_files(tables), lambda file: file.series
    ).items():
        baseline_bytes, baseline_day = 0, None
        for name, files in sorted(
            group_by(series_files, lambda file: file.load).items()
        ):
            total_bytes = sum(file.size_bytes for file in files)
            day = files[0].day
            pct_change = (
                Fraction((total_bytes - baseline_bytes) * 100, total_bytes)
                if total_bytes
                else 0
            )
            is_partial = baseline_bytes != 0 and pct_change < -10
            yield SimpleNamespace(
                series=series,
                name=name,
                files=files,
                day=day,
                total=total_bytes,
                change=float(pct_change),
                partial=is_partial,
                duplicate=day == baseline_day,
                route=(
                    "Duplicate"
                    if day == baseline_day
                    else "Partial" if is_partial else "EOD"
                ),
            )
            if not is_partial:
                baseline_bytes, baseline_day = total_bytes, day


@model
def load_audit(tables):
    for load in evaluate_loads(tables):
        cutoff = tables.setting("cutoff", load.series[1])
        before_cutoff = (
            cutoff and load.day < datetime.strptime(cutoff, "%m/%d/%Y").date()
        )
        for file in load.files:
            metadata = (
                file.file_path,
                *load.series[1:],
                load.day,
                file.chunk is not None,
                file.chunk or 0,
            )
            yield *metadata, file.size_bytes, load.total, load.change, load.partial, before_cutoff, load.duplicate


@model
def eod_routing(tables):
    for load in evaluate_loads(tables):
        _, company, feed, trailer = load.series
        should_reprocess = load.route == "EOD" and trailer in tables.entries(
            "reprocess", f"{company}_{feed}"
        )
        for file in load.files:
            binary_name = (
                basename(file.file_path)[:-4] + ".bin" if should_reprocess else None
            )
            yield file.file_path, company, feed, trailer, load.route, binary_name


@model
def eod_file_sets(tables):
    positions = Counter()
    for load in evaluate_loads(tables):
        if load.route == "EOD":
            positions[load.series] += 1
            file_names = sorted(basename(file.file_path) for file in load.files)
            is_chunked = any(file.chunk is not None for file in load.files)
            yield load.series[0], load.name, *load.series[1:], positions[
                load.series
            ], is_chunked, file_names


@model
def eod_count_reconciliation(tables):
    routed = list(eod_routing(tables))
    feed_counts = Counter(row[1:3] for row in routed)
    route_counts = Counter(
        (row[4], *row[1:3], row[3] if row[4] == "EOD" else "") for row in routed
    )
    return [
        (*key, count, feed_counts[key[1:3]], len(routed), len(routed))
        for key, count in route_counts.items()
    ]


@model
def missing_chunks(tables):
    for load in evaluate_loads(tables):
        chunks = [file.chunk for file in load.files if file.chunk is not None]
        if missing := sorted(set(range(1, max(chunks, default=0))) - set(chunks)):
            yield load.series[0], load.name, len(chunks), max(chunks), missing


@model
def load_gaps(tables):
    for series, loads in group_by(
        evaluate_loads(tables), lambda load: load.series
    ).items():
        load_days, eod_days = {load.day for load in loads}, {
            load.day for load in loads if load.route == "EOD"
        }
        days = (
            min(load_days) + timedelta(offset)
            for offset in range((max(load_days) - min(load_days)).days + 1)
        )
        for has_eod_load, span in groupby(
            (day for day in days if day.weekday() < 5), eod_days.__contains__
        ):
            if not has_eod_load:
                span = list(span)
                yield *series, span[0], span[-1], len(span), len(
                    load_days.intersection(span)
                )


@model
def numbered_file_list(tables):
    paths = sorted({row.file_path for row in tables.landed_files})
    return [
        (path, file_no, basename(path), len(paths))
        for file_no, path in enumerate(paths, 1)
    ]


@model
def stream_load_audit(tables):
    for load in evaluate_loads(tables):
        yield load.series[0], load.name, len(
            load.files
        ), load.total, load.partial, load.duplicate


@model
def stream_landing_windows(tables):
    windows = group_by(
        load_files(tables),
        lambda f: (f.series[1], f.landed_at.replace(minute=0, second=0, microsecond=0)),
    )
    for key, files in windows.items():
        yield *key, len(files), sum(f.size_bytes for f in files), sum(
            f.landed_at.date() > f.day for f in files
        )
