"""Test data builders for parameter documents, copybooks and records."""

import json


def element(name, data_type="text", length=2, scale=None, **extra):
    return {
        "Element": name,
        "DataType": data_type,
        "ByteLength": length,
        "Scale": scale,
        "Key": False,
        **extra,
    }


CATCH_ALL = element("UnKnown", "hex", 1000)
PREFACE = [
    element("remLen", "ubinary", 4),
    element("CycleDate", "text", 8),
    element("RecType", "text", 4),
    element("MRID_NO", "text", 9),
    element("MRRecNum", "ubinary", 4),
    element("RecNum", "ubinary", 4),
    element("SeqNum", "ubinary", 4),
    element("StartBytePos", "ubinary", 8),
]


def layout_document(feed, record_types, zone="raw", **extra):
    folder_prefix = f"{zone}/aa-host/{feed.lower()}/previous/{feed.lower()}-"
    layouts = {
        name: {
            "PreviousBucket": "lake",
            "PreviousFolder": folder_prefix + name.strip(),
            "Elements": elements,
        }
        for name, elements in record_types.items()
    }
    return {"Company": "AA", "FileName": feed, "RecordTypes": layouts, **extra}


def binary_feed(feed, record_types):
    """Build a ``live_feeds`` row that uses the first record type as the master."""
    document = layout_document(
        feed,
        record_types,
        RecordPreface=PREFACE,
        EODFolder=f"raw/aa-host/{feed.lower()}/eod",
    )
    return feed, "binary", next(iter(record_types)), json.dumps(document)


def splitting_document(feed, templates, key_length=6, cycle_length=8, **extra):
    fields = (
        "READREM",
        "CYCLEDATE",
        "RECTYPE",
        "MRUNIQUESEQUENCE",
        "MRRECNUMBER",
        "RECNUMBER",
        "SEQNUMBER",
    )
    info = {"LENGTH_MRID": key_length}
    for field in (*fields, "STARTBYTEPOS"):
        info |= {
            f"LENGTH_{field}": 4,
            f"TYPE_{field}": "text" if field in ("CYCLEDATE", "RECTYPE") else "ubinary",
        }
    info["LENGTH_CYCLEDATE"] = cycle_length
    return json.dumps(
        {
            "Company": "AA",
            "FileName": feed,
            "PrefaceInfo": info,
            "RecordTemplates": templates,
            **extra,
        }
    )


def template(name, *fields, **extra):
    """Build a record template from ``(field, length, conversion, value)`` key fields."""
    return {
        "ID": name,
        "MRID": [
            dict(zip(("Field", "Length", "Conversion", "Value"), f)) for f in fields
        ],
        **extra,
    }


def copybook(*lines):
    return "".join(
        f"{line_number:06d} {line}\n" for line_number, line in enumerate(lines, 1)
    )


def encode_ebcdic(text):
    return text.encode("cp500")


def frame_records(*payloads):
    """Prefix each payload with its record descriptor word (RDW) and concatenate the records."""
    return b"".join(
        (len(payload) + 4).to_bytes(2) + b"\0\0" + payload for payload in payloads
    )
