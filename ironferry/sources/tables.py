"""Input tables, each stored in a data folder as a ``<name>.parquet`` file or dataset."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "config_files": "file_path string, body string",
    "copybooks": "file_path string, body string",
    "extract_files": "file_id bigint, feed string, cycle_date date, arrived_at timestamp, content binary",
    "feed_registry": """copybook_name string, kind string, company string, base_folder string,
        file_folder string, params_path string, db_name string, table_name string""",
    "lake_lines": "file_path string, line_no bigint, table_name string, line string",
    "lake_settings": "setting string, applies_to string, entry string, setting_value string",
    "landed_files": "file_path string, size_bytes bigint, landed_at timestamp",
    "live_feeds": "feed string, kind string, master_type string, params string",
    "policy_snapshots": """cycle_date date, rec_type string, mrid_company string, mrid_policy string,
        mr_rec_num bigint, rec_num bigint, seq_num bigint, start_byte_pos bigint, status string,
        plan_code string, agency_code string, insured_name string, face_amount decimal(12,2),
        premium decimal(12,2), paid_to date, remark string, loaded_at timestamp""",
    "source_programs": "program_id bigint, program_name string, output_files array<string>, body string",
    "split_records": """record_id bigint, feed string, cycle_date date, rec_type string, mrid string,
        seq_num bigint, body binary""",
    "text_lines": "file_id bigint, line_no bigint, feed string, file_name string, arrived_at timestamp, line string",
    "workbook_cells": """workbook_id bigint, release string, sheet string, row_no bigint, col_no bigint,
        cell_value string""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
