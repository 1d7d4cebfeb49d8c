"""The smallest sample tables, extended with edge-case rows for every rule.

All added rows, including the corrupted lines and documents, are synthetic test data.
"""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flowforest.schema import normalise_column_name

NOON = datetime(2025, 3, 20, 12, tzinfo=UTC)
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# The first sorts before the second by code point, but after it in UTF-16.
WIDE_LETTER = "\N{FULLWIDTH LATIN SMALL LETTER A}"
EMOJI = "\N{GRINNING FACE}"
VALID_NUMERIC_STRINGS = ["+1", "1.", ".5", "1e2", " 2 ", "-0", "007", "0.5005"]
INVALID_NUMERIC_STRINGS = [
    "",
    " ",
    "1d",
    "1f",
    "0x1",
    "1_0",
    "NaN",
    "Infinity",
    "\t1",
    "1\n",
    "1 2",
    "e5",
    ".",
    "--1",
]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables in ``source_dir`` to ``target_dir`` and append the edge-case rows."""
    catalog = sorted(
        pq.read_table(source_dir / "feature_catalog.parquet").to_pylist(),
        key=lambda row: row["field_no"],
    )
    field_names = [row["field_name"] for row in catalog]
    row_factories = {
        "network_sessions": _make_sessions,
        "capture_lines": lambda rows: _make_capture_lines(field_names),
        "session_documents": lambda rows: _make_documents(field_names),
        "model_outputs": lambda rows: _make_outputs(),
        "label_reviews": lambda rows: _make_reviews(),
        "model_runs": _make_runs,
        "forest_nodes": lambda rows: _make_nodes(),
        "category_codes": lambda rows: [
            {"field_name": "proto", "category": "also-tcp", "code": 1}
        ],
        "feature_catalog": lambda rows: [],
    }
    for table_name, make_rows in row_factories.items():
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        rows = table.to_pylist()
        pq.write_table(
            pa.Table.from_pylist(rows + make_rows(rows), table.schema),
            target_dir / f"{table_name}.parquet",
        )


def make_capture_line(field_names: list[str], **overrides: str) -> str:
    """Build a capture line from valid defaults, applying ``overrides`` by column name."""
    defaults = {
        "srcip": "10.9.9.9",
        "proto": "tcp",
        "state": "FIN",
        "stime": "1742472000",
        "sttl": "254",
    }
    return ",".join(
        {**defaults, **overrides}.get(normalise_column_name(name), "1")
        for name in field_names
    )


def _make_sessions(rows: list[dict]) -> list[dict]:
    complete_row = next(
        row
        for row in rows
        if all(value is not None and value == value for value in row.values())
    )
    defaults = {
        **complete_row,
        "proto": "1",
        "state": "2",
        "ct_ftp_cmd": "0",
        "stime": NOON,
        "ltime": NOON,
        "label": 0,
    }
    attack = {"label": 1, "attack_cat": " Odd One "}
    edge_cases = [
        *(
            {**attack, "srcip": "10.7.7.7", "dstip": dstip}
            for dstip in ("10.8.0.1", "10.8.0.2", None)
        ),
        *(
            {"dur": dur}
            for dur in (
                0.5005,
                0.501,
                0.5004999,
                -0.5005,
                -0.0,
                0.0,
                -0.0004,
                1e12 + 0.5,
            )
        ),
        *({"sload": value} for value in (math.inf, -math.inf, math.nan, None)),
        *(
            {"ct_ftp_cmd": text}
            for text in (*VALID_NUMERIC_STRINGS, *INVALID_NUMERIC_STRINGS, "1e999")
        ),
        *({"label": label} for label in (2, -1, None)),
        *(
            {"service": service, "proto": proto}
            for service, proto in (("*", " 1 "), (" HTTP ", "01"), ("", " PIM"))
        ),
        *({"sbytes": size, "srcip": "10.6.6.6"} for size in (-5, None, 2**33)),
        {**attack, "srcip": "loop", "dstip": "loop"},
        {**attack, "srcip": EMOJI, "dstip": WIDE_LETTER},
        *(
            {
                **attack,
                "srcip": f"chain-{edge * 7 % 31}",
                "dstip": f"chain-{(edge + 1) * 7 % 31}",
            }
            for edge in range(30)
        ),
        {"dstip": "", "dsport": ""},
        {"srcip": "10.5.5.5", "dstip": None, "dsport": None},
        {"service": None, "dsport": None},
        {"service": None, "dsport": None, "dur": math.nan},
        {"srcip": None},
        {"stime": None, "ltime": None},
        {"stime": NOON + timedelta(microseconds=1)},
        {"stime": NOON + timedelta(hours=12, microseconds=-1)},
        *[{"srcip": "10.4.4.4"}] * 400,
    ]
    return [
        {**defaults, **overrides, "session_id": session_id}
        for session_id, overrides in enumerate(edge_cases, start=1)
    ]


def _make_capture_lines(field_names: list[str]) -> list[dict]:
    valid_line = make_capture_line(field_names)
    texts = [
        *(
            BYTE_ORDER_MARK + valid_line,
            valid_line + "\r",
            valid_line + "\r\r",
            valid_line + " \r",
            valid_line + ",",
            valid_line[:-2],
        ),
        *(
            "",
            " ",
            "\r",
            BYTE_ORDER_MARK,
            "\t",
            ",",
            "," * 48,
            ",".join(field_names),
            "#" * 50_000,
            valid_line + valid_line,
        ),
        *(
            make_capture_line(field_names, dur=text)
            for text in (
                *VALID_NUMERIC_STRINGS,
                *INVALID_NUMERIC_STRINGS,
                "1e999",
                "9" * 400,
            )
            if "\n" not in text
        ),
        *(
            make_capture_line(field_names, sbytes=str(size))
            for size in (2**63 - 1, 2**63, -(2**63), "+5", "5.0", "0" * 30 + "7")
        ),
        *(
            make_capture_line(field_names, stime=text)
            for text in ("0", "-0", "-1", "253402300799", "253402300800", "")
        ),
        *(
            make_capture_line(field_names, proto=text)
            for text in (" TCP ", "Quic", "quic", "", "7", '"tcp"', EMOJI, WIDE_LETTER)
        ),
        make_capture_line(field_names, service="a\rb", attack_cat='"', label=""),
        make_capture_line(field_names, dur="x", sbytes="y"),
    ]
    lines = [
        {"file_name": "odd one+1%.csv", "line_no": index + 1, "line_text": text}
        for index, text in enumerate(texts)
    ]
    return [
        *lines,
        *lines[:20],
        {"file_name": "junk.csv", "line_no": 1, "line_text": "junk"},
    ]


def _make_documents(field_names: list[str]) -> list[dict]:
    defaults = dict.fromkeys(field_names, 1)
    values = (
        True,
        False,
        None,
        [1],
        {"dur": 1},
        -1.5e-7,
        2**63 - 1,
        2**63,
        "true",
        "s1",
        *VALID_NUMERIC_STRINGS,
        *INVALID_NUMERIC_STRINGS,
    )
    bodies = [
        *(json.dumps({**defaults, "dur": value}) for value in values),
        json.dumps(
            {
                **defaults,
                "Label": None,
                "label": 1,
                "DUR": 5,
                "": 1,
                'a"b\\': EMOJI,
                "only null": None,
            }
        ),
        json.dumps(defaults, indent=2),
        *(
            '{"dur": 2, "dur": 2}',
            '{"nested": {"a": 1, "a": 2}}',
            '{"mixed": 1}',
            '{"mixed": 1.0}',
            " {} ",
        ),
        *(
            "",
            "null",
            "5",
            '"text"',
            "[]",
            '[{"dur": 1}]',
            '{"dur": 1',
            '{"dur": 1} x',
            '{"dur": 1}{"dur": 2}',
        ),
    ]
    return [
        {"document_id": document_id, "body": body}
        for document_id, body in enumerate(bodies, start=1)
    ]


def _make_outputs() -> list[dict]:
    defaults = {
        "run_id": 900,
        "session_id": 1,
        "scored_at": NOON,
        "prediction": 1.0,
        "label": 1.0,
        "features": [1.0] * 20,
        "probability": [0.25, 0.75],
        "raw_prediction": [25.0, 75.0],
    }
    half_hour = timedelta(minutes=30)
    microsecond = timedelta(microseconds=1)
    arrays = (
        None,
        [],
        [None],
        [0.5],
        [0.5, None],
        [0.5, 0.5],
        [math.nan, math.inf],
        [-0.5, 1.5],
        [0.2, 0.3, 0.5],
    )
    scores = (0.0, -0.0, 0.07, 0.29, 0.57, 0.58, 0.1 + 0.2, 0.3, 1.0)
    edge_cases = [
        *(
            {"scored_at": NOON + offset, "session_id": 2}
            for offset in (half_hour, 2 * half_hour + microsecond)
        ),
        *(
            {"scored_at": NOON + timedelta(days=days), "session_id": 3}
            for days in (6, 7, 20)
        ),
        *(
            {column: array}
            for column in ("features", "probability", "raw_prediction")
            for array in arrays
        ),
        {
            "features": [
                2e23,
                1e23,
                2.0**-44,
                8.556931967760051e16,
                12345678.0,
                1e7,
                9999999.0,
                1e-3,
                1e-4,
                -math.inf,
            ]
        },
        *(
            {"features": features}
            for features in ([0.5005, 9.0, 1.0], [math.nan, 9.0, None])
        ),
        *(
            {"probability": [1 - score, score], "label": label}
            for score in scores
            for label in (0.0, 1.0)
        ),
        *(
            {column: value}
            for column in ("label", "prediction")
            for value in (None, math.nan, 2.0, 0.0)
        ),
        *(
            {"session_id": session_id, "label": label}
            for session_id in (None, -1)
            for label in (0.0, 1.0)
        ),
        {"run_id": 901},
        {"run_id": -902, "label": 0.0, "prediction": 0.0},
        {"run_id": 903, "label": None},
        *[{"label": 0.0}] * 150,
    ]
    return [
        {**defaults, **overrides, "output_id": output_id}
        for output_id, overrides in enumerate(edge_cases, start=1)
    ]


def _make_reviews() -> list[dict]:
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    reviews = [
        (1, 1, NOON - microsecond, 0, ""),
        (3, 1, NOON + day, 1, None),
        (2, 1, NOON + day, 0, ""),
        (2, 1, NOON + day, 0, ""),
        (4, 1, NOON + 2 * day, None, "undecided"),
        (5, 2, NOON + timedelta(minutes=30), 1, "Flood"),
        (6, 3, NOON + 7 * day + microsecond, 0, ""),
        (7, 4, NOON, 2, "not a verdict"),
        (8, -1, NOON, 1, "Worm"),
    ]
    return [
        dict(
            zip(("review_id", "session_id", "reviewed_at", "label", "attack_cat"), row)
        )
        for row in reviews
    ]


def _make_runs(rows: list[dict]) -> list[dict]:
    latest_trained_at = max(row["trained_at"] for row in rows)
    return [
        {"run_id": 900, "trained_at": latest_trained_at, "feature_indices": [2, 40, 2]},
        {"run_id": 7, "trained_at": latest_trained_at, "feature_indices": []},
    ]


def _make_nodes() -> list[dict]:
    single_leaf_tree = [(500, 1, -1, 0.0, 3.0, 1.0)]
    unreachable_nodes = [(500, 2, -1, 0.0, 1.0, 1.0)]
    # A left-deep tree of ten splits, each on the rounded duration or on a distinct feature.
    split_features = [2, 2, *range(32, 40)]
    split_nodes = [
        (
            -3,
            2**depth,
            split_features[depth],
            0.5 + depth,
            40.0 - depth,
            20.0 - 2 * depth,
        )
        for depth in range(10)
    ]
    right_leaves = [(-3, 2**depth + 1, -1, 0.0, 1.0, 2.0) for depth in range(1, 11)]
    nodes = [
        *single_leaf_tree,
        *unreachable_nodes,
        *split_nodes,
        *right_leaves,
        (-3, 2**10, -1, 0.0, 30.0, 0.0),
    ]
    return [
        dict(
            zip(
                (
                    "tree_no",
                    "node_no",
                    "feature_index",
                    "threshold",
                    "weight0",
                    "weight1",
                ),
                row,
            )
        )
        for row in nodes
    ]
