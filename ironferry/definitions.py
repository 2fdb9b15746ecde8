"""External table definitions, with DDL script generation and parsing."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from ironferry.functions.casts import number
from ironferry.sql import identifier

# Storage clauses for CREATE EXTERNAL TABLE.
TSV_STORAGE_CLAUSE = r"""ROW FORMAT DELIMITED FIELDS TERMINATED BY '\t'
STORED AS TEXTFILE
LOCATION '{location}/'
TBLPROPERTIES ('areColumnsQuoted'='false', 'skip.header.line.count'='1');
"""
PARQUET_STORAGE_CLAUSE = """STORED AS PARQUET
LOCATION '{location}/'
TBLPROPERTIES ('parquet.compression'='SNAPPY');
"""
PARTITION_CLAUSE = "PARTITIONED BY ({partition})\n"

# Matches one CREATE EXTERNAL TABLE statement as formatted in the generated DDL.
CREATE_TABLE_PATTERN = re.compile(
    r"^CREATE EXTERNAL TABLE (?P<name>[^\n]+) \(\n(?P<columns>.*?)\n\)\n"
    r"(?:PARTITIONED BY \((?P<partition>[^\n]+)\)\n)?(?P<storage>.*?)^LOCATION '(?P<location>[^\n]*?)/?'$",
    re.DOTALL | re.MULTILINE,
)


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Make column names unique by adding a numeric suffix to case-insensitive duplicates."""
    seen = {}
    for name in names:
        candidates = (
            name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1)
        )
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in seen
        )
        seen[unique_name.lower()] = unique_name
    return list(seen.values())


class TypedColumn(NamedTuple):
    name: str
    sql_type: str

    @property
    def is_number(self) -> bool:
        return self.sql_type.startswith(("bigint", "decimal"))

    @property
    def declaration(self) -> str:
        return f"{identifier(self.name)} {self.sql_type}"

    def value(self, cell: str) -> str:
        """Cast a string to the column type without truncating text. Empty strings and invalid numbers become null."""
        return number(cell, self.sql_type) if self.is_number else f"nullif({cell}, '')"


@dataclass(frozen=True)
class TableDefinition:
    """An external ``database.table`` backed by ``tab`` or ``parquet`` files, with an optional partition column."""

    name: str
    columns: Sequence[TypedColumn]
    location: str
    storage: str
    partition: TypedColumn | None = None

    @property
    def all_columns(self) -> list[TypedColumn]:
        return [*self.columns, *([self.partition] if self.partition else [])]

    @property
    def declarations(self) -> str:
        return ", ".join(column.declaration for column in self.all_columns)

    def script(self) -> str:
        """Return DDL that creates the table, and its database if that does not exist."""
        columns = ",\n  ".join(map(" ".join, self.columns))
        partitioning = (
            PARTITION_CLAUSE.format(partition=" ".join(self.partition))
            if self.partition
            else ""
        )
        storage = (
            TSV_STORAGE_CLAUSE if self.storage == "tab" else PARQUET_STORAGE_CLAUSE
        ).format(location=self.location)
        database_ddl = f"CREATE DATABASE IF NOT EXISTS {self.name.split('.')[0]};\n"
        return f"{database_ddl}\nCREATE EXTERNAL TABLE {self.name} (\n  {columns}\n)\n{partitioning}{storage}"


def parse_scripts(scripts: Iterable[str]) -> list[TableDefinition]:
    """Parse table definitions from generated DDL scripts, tolerating edited names, types and locations."""
    definitions = []
    for match in (
        match
        for script in scripts
        for match in CREATE_TABLE_PATTERN.finditer(script.replace("\r\n", "\n"))
    ):
        names, types = zip(
            *(line.strip().rsplit(" ", 1) for line in match["columns"].split(",\n"))
        )
        columns = list(
            map(TypedColumn, deduplicate_column_names(names), map(str.lower, types))
        )
        storage = "parquet" if "STORED AS PARQUET" in match["storage"] else "tab"
        partition = match["partition"] and TypedColumn(
            *match["partition"].rsplit(" ", 1)
        )
        definitions.append(
            TableDefinition(
                match["name"].lower(), columns, match["location"], storage, partition
            )
        )
    return definitions
