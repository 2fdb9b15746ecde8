import json
import re
from collections import Counter
from fnmatch import fnmatchcase
from types import SimpleNamespace

from tests.models.common import dirname, group_by, split_lines, model, basename

PROCESSING = "processing_params_*.json"
TEXT_LAYOUT = "cobol_parsing_params_*.json"
DELTA_COLUMNS = "datalake_operation string, datalake_timestamp string"
ZONED = ("numeric", "stnumeric", "slnumeric")
PACKED = ("scomp3", "ucomp3")


def named(tables, *patterns):
    return [
        row
        for row in tables.config_files
        if any(fnmatchcase(basename(row.file_path), glob) for glob in patterns)
    ]


def parse_document(body, *required):
    """Parse ``body`` as a JSON object, returning None if it is invalid or a required key is missing or null."""
    try:
        document = json.loads(body)
    except (TypeError, ValueError):
        return None
    return (
        document
        if isinstance(document, dict)
        and all(document.get(key) is not None for key in required)
        else None
    )


def flatten_layouts(document, has_preface=True):
    def flatten_record(record_type, layout, preface, members, suffix):
        depths = range(1, suffix.count("-") + 1)
        indexes = [
            {
                "Element": f"subIndex_{n}",
                "DataType": "ubinary",
                "ByteLength": 4,
                "Scale": None,
            }
            for n in depths
        ]
        elements = [member for member in members if isinstance(member, dict)]
        data_columns = [
            column
            for element in elements
            for column in (*element.get("SourceFields", ()), element)
        ]
        master_key = [
            column["Element"] for column in preface if "MRID" in column["Element"]
        ]
        columns = preface[1:] + indexes + data_columns
        yield SimpleNamespace(
            record_type=record_type,
            suffix=suffix,
            folder=layout["PreviousFolder"] + suffix,
            table_id=record_type.strip() + suffix.replace("-", "_"),
            preface=preface,
            own=data_columns,
            columns=columns,
            names=[column["Element"] for column in columns],
            keys=[*master_key, "SeqNum", *(column["Element"] for column in indexes)],
        )
        for group_no, group in enumerate(
            (member for member in members if isinstance(member, list)), 1
        ):
            yield from flatten_record(
                record_type, layout, preface, group[:-1], f"{suffix}-{group_no}"
            )

    for name, layout in document["RecordTypes"].items():
        is_special = name in document.get("SpecialTrailerIds", ())
        preface = (
            document["SpecialTrailerPreface"][name]
            if is_special
            else document.get("RecordPreface")
        )
        if preface is not None or not has_preface:
            yield from flatten_record(
                name, layout, preface if has_preface else [], layout["Elements"], ""
            )


def stored_tables(tables, well_named=False):
    """Yield ``(key, document, table)`` for each table defined in a valid config document."""
    for row in named(tables, PROCESSING, TEXT_LAYOUT):
        has_preface = basename(row.file_path).startswith("processing")
        document = parse_document(
            row.body,
            "Company",
            "FileName",
            "RecordTypes",
            *["RecordPreface"] * has_preface,
        )
        table_defs = list(flatten_layouts(document, has_preface)) if document else []
        if well_named and any(
            re.search("[- ]", name) for table in table_defs for name in table.names
        ):
            continue
        if has_preface or not any(table.suffix for table in table_defs):
            yield from (
                ((row.file_path, table.record_type, table.suffix), document, table)
                for table in table_defs
            )


def is_processing(key):
    return basename(key[0]).startswith("processing")


def scope(table):
    return "/".join(table.folder.split("/")[1:3])


def variant_folder(table, variant):
    return table.folder.replace("/previous/", f"/{variant}/")


def catalog_name(tables, table, prefix):
    symbols = tables.entries("trailer_symbol", scope(table)) or tables.entries(
        "trailer_symbol", "default"
    )
    record_type = table.record_type.strip()
    stem = basename(table.folder)
    stem = stem.replace(record_type, symbols.get(record_type, record_type)).replace(
        "-", "_"
    )
    database = tables.setting("database", scope(table)) or "dl_" + re.sub(
        "[-/]", "_", scope(table)
    )
    return (
        f"{database}.{prefix}_{'refined_' * table.folder.startswith('refined/')}{stem}"
    )


def sql_type(column):
    kind = column["DataType"]
    length = int(column["ByteLength"])
    scale = column["Scale"]
    if kind in ZONED + PACKED:
        return (
            f"decimal({min(length * (2 if kind in PACKED else 1), 38)},{scale})"
            if scale
            else "bigint"
        )
    if kind in ("sbinary", "ubinary"):
        return "bigint" if length < 8 else f"decimal({min(len(str(256**length)), 38)})"
    widths = {
        "text": length,
        "null": length,
        "specialtext": length,
        "hex": 2 * length,
        "quotedtext": length + 2,
    }
    return f"varchar({widths[kind]})" if kind in widths else "string"


def get_cast_type(type_name):
    return (
        "long"
        if type_name == "bigint"
        else type_name if type_name.startswith("decimal") else None
    )


def typed(tables, table):
    """Yield ``(name, sql_type, cast_type, warning)`` for each column of a table."""
    width_overrides = tables.entries("field_width", scope(table))
    for column in table.columns:
        name = column["Element"]
        kind = column["DataType"]
        length = int(column["ByteLength"])
        if name in width_overrides:
            yield name, f"varchar({width_overrides[name]})", None, None
            continue
        wide = (kind in ZONED and length >= 18) or (kind in PACKED and length >= 9)
        unknown = sql_type(column) == "string" and not kind.startswith(
            ("date", "Comp3_")
        )
        yield name, sql_type(column), get_cast_type(sql_type(column)), (
            "wide" if wide else "unknown_type" if unknown else None
        )


def wildcard(document, table, variant):
    return f"{variant_folder(table, variant)}/{document['Company']}_{document['FileName']}_{table.table_id}_*.tab"


@model
def lake_columns(tables):
    for key, _, table in stored_tables(tables):
        for position, col in enumerate(table.columns, 1):
            invalid_name = bool(re.search("[- ]", col["Element"]))
            yield *key, position, col["Element"], col["DataType"], int(
                col["ByteLength"]
            ), col["Scale"], invalid_name


@model
def column_types(tables):
    for key, _, table in stored_tables(tables):
        yield from (
            (*key, position, *column)
            for position, column in enumerate(typed(tables, table), 1)
        )


@model
def table_ddl_scripts(tables):
    for key, _, table in stored_tables(tables, well_named=True):
        columns = [
            f"{name} {type_name}" for name, type_name, *_ in typed(tables, table)
        ]
        date_cols = [col for col in columns if col.upper().startswith("CYCLEDATE ")]
        specs = {
            ("current", "curr"): ("tab", ", ".join(columns), None),
            ("previous", "prev"): ("tab", ", ".join(columns), None),
            ("delta", "delta"): ("tab", ", ".join([*columns, DELTA_COLUMNS]), None),
        }
        if date_cols:
            specs["eod", "eod"] = (
                "parquet",
                ", ".join(col for col in columns if col not in date_cols),
                date_cols[-1],
            )
        for (variant, prefix), spec in specs.items():
            yield *key, variant, catalog_name(tables, table, prefix), variant_folder(
                table, variant
            ), *spec


@model
def history_ddl_scripts(tables):
    affixes = {"current": ("curr", "", ""), "eod": ("eod", "p", "-parquet")}
    for *key, variant, name, location, storage, columns, partition in table_ddl_scripts(
        tables
    ):
        for period in ("eod", "eom") if variant in affixes else ():
            prefix, tag, suffix = affixes[variant]
            history = f"history/{period}{suffix}"
            renamed = name.replace(f".{prefix}_", f".{tag}{period}_"), location.replace(
                f"/{variant}/", f"/{history}/"
            )
            yield *key, history, *renamed, storage, columns, partition


@model
def cdc_configs(tables):
    rows = []
    for key, _, table in stored_tables(tables, well_named=True):
        if is_processing(key):
            casts = {name: cast for name, _, cast, _ in typed(tables, table) if cast}
            target = variant_folder(table, "current"), catalog_name(
                tables, table, "curr"
            )
            column_lists = (
                ",".join(table.keys),
                "CycleDate,RecType,MRRecNum,RecNum,StartBytePos",
            )
            rows.append(
                (
                    *key,
                    *target,
                    *column_lists,
                    ";".join(map(":".join, casts.items())),
                    len(casts),
                )
            )
    for file_rows in group_by(rows, lambda row: row[0]).values():
        yield from (
            (*row, sum(file_row[-1] for file_row in file_rows)) for row in file_rows
        )


@model
def eod_schema_lists(tables):
    for key, document, table in stored_tables(tables, well_named=True):
        yield *key, table.table_id, table.names, variant_folder(
            table, "current"
        ), document.get("EODFolder")


def manifest_name(tables, document, table, variant):
    feed = tables.setting("file_alias", document["FileName"]) or document["FileName"]
    return f"{document['Company']}_{feed}_{table.table_id}{'_CDC' * (variant == 'delta')}_GLBL.manifest"


@model
def manifest_files(tables):
    for key, document, table in stored_tables(tables):
        for variant in ("current", "previous", "delta"):
            folder = table.folder.split("/")[2] + f"-{variant}" * (variant != "current")
            name = manifest_name(tables, document, table, variant)
            yield *key, variant, folder, name, wildcard(document, table, variant)


@model
def masked_manifests(tables):
    for key, document, table in stored_tables(tables):
        feed = document["FileName"]
        segments = wildcard(document, table, "current").split("/")
        segments[2], trailers = tables.setting("masked_folder", feed), tables.entries(
            "masked_trailer", feed
        )
        if tables.entries("masked_short_pattern", feed):
            segments[-1] = segments[-1].replace("_*", "*")
        if segments[2] and (
            not trailers
            or {table.table_id, table.table_id.replace("_", "-")} & trailers.keys()
        ):
            yield *key, manifest_name(tables, document, table, "current"), "/".join(
                segments
            )


@model
def environment_release(tables):
    definitions = {
        key: (document, table) for key, document, table in stored_tables(tables)
    }
    wildcards = {(*row[:4], False): row[-1] for row in manifest_files(tables)}
    wildcards |= {
        (*row[:3], "current", True): row[-1] for row in masked_manifests(tables)
    }
    for *key, variant, name, folder, _, _, _ in table_ddl_scripts(tables):
        document, table = definitions[tuple(key)]
        targets = {False: (name, folder)}
        segments = folder.split("/")
        segments[2] = tables.setting("masked_folder", document["FileName"])
        if segments[2]:
            database = tables.setting("database", scope(table)) or "dl_" + "_".join(
                segments[1:3]
            ).replace("-", "_")
            targets[True] = f"{database}.{name.split('.', 1)[1]}", "/".join(segments)
        for environment in ("dev", "test", "prod"):
            for masked in [False] if environment == "prod" else targets:
                bucket = f"s3://lake-{environment}.invalid/"
                pattern = wildcards.get((*key, variant, masked))
                feed = (
                    f"{document['Company']}_{document['FileName']}{'_MASKED' * masked}"
                )
                script = f"{environment.upper()}_{feed}_{variant.upper()}.txt"
                locations = (
                    f"{bucket}{targets[masked][1]}/",
                    pattern and bucket + pattern,
                )
                yield environment, *key, variant, masked, script, targets[masked][
                    0
                ], *locations


@model
def table_pair_list(tables):
    for key, document, table in stored_tables(tables):
        if is_processing(key) and not tables.entries("skip_diff", document["FileName"]):
            yield *key, catalog_name(tables, table, "curr"), catalog_name(
                tables, table, "prev"
            )


@model
def table_name_collisions(tables):
    names = [
        (*key, catalog_name(tables, table, "curr").lower())
        for key, _, table in stored_tables(tables)
    ]
    name_counts = Counter(row[-1] for row in names)
    return [(*row, name_counts[row[-1]]) for row in names if name_counts[row[-1]] > 1]


def parse_processing_or_flat(body):
    nested = parse_document(body, "Company", "FileName", "RecordPreface", "RecordTypes")
    return nested or parse_document(
        body, "Company", "FileName", "TrailerID", "Elements"
    )


@model
def field_count_report(tables):
    totals = []
    for row in named(tables, "*processing_params*"):
        if not (document := parse_processing_or_flat(row.body)):
            continue
        if "RecordTypes" in document:
            tables_by_type = group_by(
                flatten_layouts(document), lambda table: table.record_type
            )
            counts = {
                name: sum(len(table.own) for table in group) - 1
                for name, group in tables_by_type.items()
            }
        else:
            counts = {document["TrailerID"]: len(document["Elements"])}
        feed_key = document["Company"], document["FileName"]
        yield from (
            ("trailer", row.file_path, name, *feed_key, 1, 1, count)
            for name, count in counts.items()
        )
        yield "file", row.file_path, "", *feed_key, 1, len(counts), sum(counts.values())
        totals.append(counts)
    yield "all", "", "", None, None, len(totals), sum(map(len, totals)), sum(
        sum(c.values()) for c in totals
    )


def key_width(field):
    if field["Conversion"] in ("text", "hex", *PACKED):
        return field["Length"] * (1 if field["Conversion"] == "text" else 2)
    return len(str(field["Value"])) if field["Value"] else None


def splitting_documents(tables):
    """Return each splitting document by path, with its key lengths and first validation error, if any."""
    configs = {}
    for row in named(tables, "splitting_params_*.json"):
        document = parse_document(
            row.body, "Company", "FileName", "PrefaceInfo", "RecordTemplates"
        )
        cfg = SimpleNamespace(
            document=document, declared=None, most=None, problem="unreadable"
        )
        configs[row.file_path] = cfg
        if not document:
            continue
        cfg.keyed = {
            name: body
            for name, body in document["RecordTemplates"].items()
            if body and body.get("MRID")
        }
        widths = [list(map(key_width, body["MRID"])) for body in cfg.keyed.values()]
        names = [
            [f["Field"].upper().replace(" ", "").replace("-", "_") for f in b["MRID"]]
            for b in cfg.keyed.values()
        ]
        has_unknown_width = any(None in fields for fields in widths)
        cfg.declared = document["PrefaceInfo"]["LENGTH_MRID"]
        cfg.most = None if has_unknown_width else max(map(sum, widths), default=None)
        errors = {
            "cycle_length": document["PrefaceInfo"]["LENGTH_CYCLEDATE"] != 8,
            "duplicate_field": any(len(set(fields)) < len(fields) for fields in names),
            "bad_conversion": has_unknown_width,
            "key_length": cfg.most != cfg.declared,
            "two_masters": {"MasterRecord", "DefaultRecord"} <= cfg.keyed.keys(),
        }
        cfg.problem = next(filter(errors.get, errors), None)
    return configs


def prefaces(cfg):
    """Yield ``(template, record_type, columns)`` for each record preface of a valid splitting document."""
    info = cfg.document["PrefaceInfo"]

    def get_columns(**entries):
        return [
            (name, info[f"TYPE_{entry}"], info[f"LENGTH_{entry}"])
            for name, entry in entries.items()
        ]

    for template, body in cfg.keyed.items():
        columns = get_columns(
            remLen="READREM", CycleDate="CYCLEDATE", RecType="RECTYPE"
        )
        if template == "HeaderRecord":
            columns.append(("MRID", "text", cfg.declared))
        else:
            for field in body["MRID"]:
                name = (
                    "MRID"
                    if field["Field"] == "MRID"
                    else "MRID_" + field["Field"].replace("-", "_")
                )
                is_double_width = re.search("comp3|hex", field["Conversion"])
                columns.append(
                    (name, "text", field["Length"] * (2 if is_double_width else 1))
                )
            if (padding := cfg.declared - sum(map(key_width, body["MRID"]))) > 0:
                columns.append(("MRID_FILLER", "text", padding))
        if cfg.document.get("SeparateNonUniqueRecords") is False:
            columns += get_columns(MRUniqueSequence="MRUNIQUESEQUENCE")
        columns += get_columns(
            MRRecNum="MRRECNUMBER",
            RecNum="RECNUMBER",
            SeqNum="SEQNUMBER",
            StartBytePos="STARTBYTEPOS",
        )
        is_default = template in ("MasterRecord", "DefaultRecord")
        yield template, (
            None if is_default else (body.get("Type") or {}).get("Value") or body["ID"]
        ), columns


@model
def split_key_checks(tables):
    return [
        (path, cfg.declared, cfg.most, cfg.problem)
        for path, cfg in splitting_documents(tables).items()
    ]


@model
def record_prefaces(tables):
    for path, cfg in splitting_documents(tables).items():
        for template, record_type, columns in () if cfg.problem else prefaces(cfg):
            yield from (
                (path, template, position, record_type, *column)
                for position, column in enumerate(columns, 1)
            )


def processing_path(split_path):
    return f"{dirname(split_path)}/{basename(split_path).replace('splitting', 'processing', 1)}"


@model
def preface_mismatches(tables):
    tables_by_path = group_by(stored_tables(tables), lambda row: row[0][0])
    for path, cfg in splitting_documents(tables).items():
        for key, _, table in (
            () if cfg.problem else tables_by_path[processing_path(path)]
        ):
            prefaces_by_type = {
                record_type: columns for _, record_type, columns in prefaces(cfg)
            }
            columns = prefaces_by_type.get(
                table.record_type, prefaces_by_type.get(None)
            )
            derived = columns and ", ".join(
                " ".join(map(str, column)) for column in columns[1:]
            )
            declared = ", ".join(
                f"{e['Element']} {e['DataType']} {e['ByteLength']}"
                for e in table.preface[1:]
            )
            if not table.suffix and declared != derived:
                yield key[0], path, table.record_type, declared, derived


@model
def long_running_trailers(tables):
    for path, cfg in splitting_documents(tables).items():
        for position, trailer in enumerate(
            (cfg.document or {}).get("TrailerSeparationRecCount") or (), 1
        ):
            yield path, position, cfg.document["Company"], cfg.document[
                "FileName"
            ], trailer


@model
def special_file_report(tables):
    tables_by_path = group_by(stored_tables(tables), lambda row: row[0][0])
    maps = [
        (row.file_path, parse_document(row.body) or {})
        for row in named(tables, "source_map_*.json")
    ]
    for path, cfg in splitting_documents(tables).items():
        if {"MaxRecCountForSeparation", "TrailerSeparationRecCount"} & (
            cfg.document or {}
        ).keys():
            feed_tables = tables_by_path[processing_path(path)]
            folders = (
                feed_tables[0][2].folder.split("/")[1:3]
                if feed_tables
                else (None, None)
            )
            entries = [
                (map_path, key)
                for map_path, body in maps
                for key in body
                if basename(body[key]) == basename(path)
            ]
            yield from ((path, *entry, *folders) for entry in entries or [("", "")])


def element_names(node):
    if isinstance(node, dict) and isinstance(node.get("Element"), str):
        yield node["Element"]
    for child in (
        node.values()
        if isinstance(node, dict)
        else node if isinstance(node, list) else ()
    ):
        yield from element_names(child)


@model
def column_name_update(tables):
    for row in named(tables, PROCESSING):
        if document := parse_processing_or_flat(row.body):
            names = {name for name in element_names(document) if "-" in name}
            body = row.body
            for name in names:
                body = re.sub(
                    rf"""(?<=(["'])){re.escape(name)}(?=\1)""",
                    name.replace("-", "_"),
                    body,
                )
            yield row.file_path, len(names), body


@model
def hyphen_line_check(tables):
    for row in named(tables, PROCESSING, TEXT_LAYOUT):
        for line_no, line in enumerate(split_lines(row.body), 1):
            if "-" in line and not line.lstrip().startswith(
                ('"PreviousBucket":', '"PreviousFolder":')
            ):
                yield row.file_path, line_no, line


@model
def ddl_database_rewrite(tables):
    for row in named(tables, "*_CURRENT.txt*"):
        new_db = tables.setting(
            "target_database", basename(row.file_path).split("_")[1]
        )
        line = next(
            (
                line
                for line in split_lines(row.body)
                if "CREATE DATABASE IF NOT EXISTS" in line
            ),
            None,
        )
        if new_db and line:
            old_db = line.split()[-1].rsplit(";", 1)[0]
            yield row.file_path, old_db, new_db, row.body.count(
                old_db
            ), row.body.replace(old_db, new_db)


@model
def json_reformat(tables):
    for row in named(tables, "*.json"):
        try:
            yield row.file_path, True, json.dumps(
                json.loads(row.body), indent=2, allow_nan=False
            )
        except (TypeError, ValueError):
            yield row.file_path, False, None


@model
def environment_promotion(tables):
    renames = {
        row.file_path: re.sub("PROD_(?=[^/]*$)", "TEST_", row.file_path, count=1)
        for row in tables.config_files
    }
    counts = Counter(renames.values())
    return [
        (old, new, new != old, new != old and (new in renames or counts[new] > 1))
        for old, new in renames.items()
    ]
