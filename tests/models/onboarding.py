import re
from types import SimpleNamespace

from tests.models import copybooks, documents
from tests.models.common import model, basename


def find_candidates(tables):
    registry = {row.copybook_name: row for row in tables.feed_registry}
    split_documents = documents.splitting_documents(tables)
    for row in tables.copybooks:
        entry = registry.get(basename(row.file_path)[:-4])
        kind, split_params = (
            entry.kind if entry else "binary"
        ), entry and split_documents.get(entry.params_path)
        items = copybooks.items(row.body)
        visible, records = [item for item in items if not item.hidden], [
            item for item in items if item.level == 2
        ]
        unsupported = {
            "binary": ("B1", "B2"),
            "delimited": ("B1", "B2", "A"),
            "fixed": ("B1", "B2", "A", "P", "B"),
        }[kind]
        errors = {
            "syntax": any(copybooks.violations(row.body)),
            "empty": not items,
            "group_usage": any(
                item.kind == "G" and {"COMP", "COMP-3"} & set(item.words)
                for item in items
            ),
            "duplicate_name": copybooks.find_duplicates(items),
            "no_target": any(item.redefines and not item.target for item in items),
            "trailer_name": kind != "delimited"
            and (not records or any("_" not in item.name for item in records)),
            "occurs": any(
                item.occurs is not None
                for item in {"binary": [], "delimited": items, "fixed": visible}[kind]
            ),
            "picture": any(item.kind in unsupported for item in visible),
            "split_params": kind == "binary" and split_params and split_params.problem,
        }
        yield SimpleNamespace(
            path=row.file_path,
            entry=entry,
            kind=kind,
            split=split_params,
            fields=[item for item in visible if item.kind != "G"],
            records={item.name[4:].split("_")[0]: item for item in records},
            problem=next(filter(errors.get, errors), None),
        )


def element(name, data_type, length, scale=None):
    return {
        "Element": name,
        "DataType": data_type,
        "ByteLength": length,
        "Scale": scale or None,
        "Key": False,
    }


def item_to_element(item, unscaled_type):
    sign = "s" if item.sign else "u"
    types = {
        "N": "numeric" if item.scale else unscaled_type,
        "P": f"{sign}comp3",
        "B": f"{sign}binary",
    }
    return element(item.name, types.get(item.kind, "text"), item.storage, item.scale)


def nested_elements(item):
    elements = []
    for child in () if item.hidden else item.children:
        child_elements = (
            [] if child.kind == "G" else [item_to_element(child, "text")]
        ) + nested_elements(child)
        occurs = {"times": child.occurs} | (
            {"dependingOn": child.depending_on} if child.depending_on else {}
        )
        elements += (
            child_elements if child.occurs is None else [[*child_elements, occurs]]
        )
    return elements


def record_elements(copybook):
    """Return the nested element list for each record type in an accepted binary copybook."""
    layouts = {
        name: [*nested_elements(item), element("UnKnown", "hex", 1000)]
        for name, item in copybook.records.items()
    }
    templates = (
        copybook.split.document["RecordTemplates"].values() if copybook.split else ()
    )
    for name in {"SC", "SN"} & {
        template.get("ID") for template in templates if template
    }:
        layouts[name] = [
            element(f"{name}BTRIDENT", "text", 2),
            element("UnKnown", "null", 4000),
        ]
    return layouts


def accepted_copybooks(tables, kind):
    return [
        copybook
        for copybook in find_candidates(tables)
        if copybook.kind == kind and not copybook.problem
    ]


@model
def copybook_acceptance(tables):
    return [
        (copybook.path, copybook.kind, copybook.problem)
        for copybook in find_candidates(tables)
    ]


@model
def copybook_to_processing_params(tables):
    def flatten(elements, depth, occurs):
        for item in elements:
            if isinstance(item, list):
                yield from flatten(item[:-1], depth + 1, item[-1])
            else:
                yield *list(item.values())[:4], depth, occurs.get("times"), occurs.get(
                    "dependingOn"
                )

    for copybook in accepted_copybooks(tables, "binary"):
        for name, elements in record_elements(copybook).items():
            yield from (
                (copybook.path, name, pos, *row)
                for pos, row in enumerate(flatten(elements, 0, {}), 1)
            )


@model
def onboard_feeds(tables):
    for copybook in (
        copybook for copybook in accepted_copybooks(tables, "binary") if copybook.split
    ):
        prefix = f"raw/{copybook.entry.base_folder}/{copybook.entry.file_folder}/previous/{copybook.entry.file_folder}-"
        prefaces = {
            name: [element(*col) for col in columns]
            for _, name, columns in documents.prefaces(copybook.split)
        }
        types = {
            name: {"PreviousFolder": prefix + name, "Elements": layout}
            for name, layout in record_elements(copybook).items()
        }
        document = {
            "RecordPreface": prefaces.get(None),
            "SpecialTrailerIds": prefaces,
            "RecordTypes": types,
        }
        table_layouts = list(
            documents.flatten_layouts(document | {"SpecialTrailerPreface": prefaces})
        )
        if any(
            re.search("[- ]", name) for table in table_layouts for name in table.names
        ):
            continue
        for table in table_layouts:
            schema_ddl = ", ".join(
                f"{name} {type_name}"
                for name, type_name, *_ in documents.typed(tables, table)
            )
            metadata = (
                copybook.path,
                table.record_type,
                table.suffix,
                documents.catalog_name(tables, table, "curr"),
            )
            yield *metadata, schema_ddl, ",".join(table.keys), documents.wildcard(
                copybook.split.document, table, "current"
            )


@model
def fixed_text_onboarding(tables):
    configs = {row.file_path: row.body for row in tables.config_files}
    for copybook in (
        copybook for copybook in find_candidates(tables) if copybook.kind == "fixed"
    ):
        document = documents.parse_document(
            configs.get(copybook.entry.params_path),
            "Company",
            "FileName",
            "DataExtractionInfo",
        )
        if copybook.problem or not document:
            yield copybook.path, (
                "bad_copybook" if copybook.problem else "no_params"
            ), None, None, None, None
            continue
        declared = [
            entry["TrailerID"] for entry in document["DataExtractionInfo"].values()
        ]
        unmatched = [
            ",".join(sorted(set(a) - set(b)))
            for a, b in ((declared, copybook.records), (copybook.records, declared))
        ]
        statuses = {
            "duplicate_ids": len(declared) - len(set(declared)),
            "period_in_key": any("." in key for key in document["DataExtractionInfo"]),
            "id_mismatch": set(declared) != set(copybook.records),
            "ok": True,
        }
        element_count = len(copybook.records) + sum(
            f.record in copybook.records.values() for f in copybook.fields
        )
        yield copybook.path, next(filter(statuses.get, statuses)), statuses[
            "duplicate_ids"
        ], *unmatched, element_count


@model
def delimited_onboarding(tables):
    for copybook in accepted_copybooks(tables, "delimited"):
        entry = copybook.entry
        feed = copybook.entry.copybook_name.split("_")[0].upper()
        columns = [element("CycleDate", "text", 8), element("RunDate", "text", 20)]
        columns += [
            *(item_to_element(item, "numeric") for item in copybook.fields),
            element("UnKnown", "text", 2000),
        ]
        schema = [(column["Element"], documents.sql_type(column)) for column in columns]
        casts = ";".join(
            f"{name}:{cast}"
            for name, type_name in schema
            if (cast := documents.get_cast_type(type_name))
        )
        for variant in ("current", "previous", "history"):
            table_name = (
                f"{entry.db_name}.{variant[:4]}_{entry.table_name or feed.lower()}"
            )
            location = f"raw/{entry.base_folder}/{entry.file_folder}/{variant}"
            is_history = variant == "history"
            wildcard = (
                f"{location}/{entry.company.upper()}_{feed}_*.tab"
                if variant == "current"
                else None
            )
            schema_ddl = ", ".join(map(" ".join, schema[is_history:]))
            yield copybook.path, variant, table_name, location, schema_ddl, (
                casts if is_history else None
            ), wildcard


@model
def registry_gaps(tables):
    names = {row.file_path: basename(row.file_path)[:-4] for row in tables.copybooks}
    registered = {r.copybook_name for r in tables.feed_registry}
    config_paths = {r.file_path for r in tables.config_files}
    yield from (
        ("unregistered", path, name)
        for path, name in names.items()
        if name not in registered
    )
    for row in tables.feed_registry:
        if row.copybook_name not in names.values():
            yield "no_copybook", row.copybook_name, row.kind
        if row.params_path is not None and row.params_path not in config_paths:
            yield "no_params", row.copybook_name, row.params_path
