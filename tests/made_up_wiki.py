"""Synthetic input tables with hub pages, nulls, duplicates, extreme IDs and malformed files."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkweave.sources.schemas import DUMP_KINDS, INPUT_TABLES

START = datetime(2025, 3, 1, tzinfo=timezone.utc)
EXTREME_IDS = [0, -1, -(2**63), 2**63 - 1, 2**63 - 2, 2**53 + 1]
EDGE_CASE_TITLES = [
    "",
    "_",
    'Quote"d',
    "Back\\slash",
    "Ünï",
    "Line\nbreak",
    "𐌰𐌱",
    "A b",
    "a_B_",
]


def write_rows(path: Path, schema: StructType, rows: list[tuple]) -> None:
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        write_rows(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def make_edge_case_tables(seed: int, n_pages: int = 120) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.03 else value

    page_ids = EXTREME_IDS + rng.sample(
        range(1, 3 * n_pages), n_pages - len(EXTREME_IDS)
    )
    rng.shuffle(page_ids)
    titles = EDGE_CASE_TITLES + [
        f"Page_{number}" for number in range(len(EDGE_CASE_TITLES), n_pages)
    ]
    names = [(title, rng.choice([0] * 9 + [1, 4])) for title in titles]
    for duplicate_index in rng.sample(range(1, n_pages), 3):
        names[duplicate_index] = names[duplicate_index - 1]
    page = [
        (
            page_id,
            maybe_null(title),
            maybe_null(namespace),
            "wikitext",
            maybe_null(rng.random() < 0.2),
        )
        for page_id, (title, namespace) in zip(page_ids, names)
    ]

    near_misses = [
        (f"_{title.lower().replace('_', ' ')}", namespace)
        for title, namespace in names[::15]
    ]
    target_names = (
        names
        + names[:3]
        + near_misses
        + near_misses[:2]
        + [(None, 0), ("Page_20", None)]
    )
    target_ids = rng.sample(range(3 * n_pages), len(target_names))
    linktarget = [(lt_id, *name) for lt_id, name in zip(target_ids, target_names)]

    def pick_nearby_index(index: int) -> int:
        return (index + rng.choice([-2, -1, 1, 1, 2, 3])) % n_pages

    redirect_indices = rng.sample(range(n_pages), n_pages // 5)
    redirect = [(10**6, 0, titles[20], None), (page_ids[30], 0, "No_such_page", "")]
    for index in redirect_indices + redirect_indices[:6]:
        title, namespace = names[
            rng.choice([pick_nearby_index(index), rng.choice(redirect_indices), 50])
        ]
        row = (
            page_ids[index],
            maybe_null(namespace),
            maybe_null(title),
            maybe_null("Top"),
        )
        redirect += [row] * rng.choice([1, 2])

    hub = rng.randrange(n_pages)
    edges = [(hub, index) for index in range(0, n_pages, 5)]
    edges += [(index, hub) for index in range(0, n_pages, 2)] + [(7, hub)] * 40
    for index in rng.choices(range(n_pages), k=2 * n_pages):
        neighbour = pick_nearby_index(index)
        edges += [(index, neighbour), (neighbour, index)][: rng.choice([1, 2])]
    edges += [
        (rng.randrange(n_pages), rng.randrange(len(target_names)))
        for _ in range(n_pages // 2)
    ]
    edges += [
        (src, dst)
        for src in range(60, 68)
        for dst in range(60, 68)
        if rng.random() < 0.9
    ]
    pagelinks = [
        (
            maybe_null(page_ids[src]),
            maybe_null(rng.choice([0, 0, 1])),
            maybe_null(target_ids[dst]),
        )
        for src, dst in edges
    ]
    pagelinks += [
        (10**6, 0, target_ids[21]),
        (10**7, 0, target_ids[21]),
        (page_ids[1], 0, 10**6),
    ]

    link_changes = []
    for change_id in rng.sample(range(10_000), 3 * n_pages):
        src, dst = rng.choice([rng.choice(edges), rng.choice(edges[-6:])])
        src, dst = rng.choice([(src, dst), (dst % n_pages, src)])
        event_time = START + timedelta(hours=3 * rng.randrange(40))
        event_time += timedelta(seconds=rng.choice([0, 0, 0, 1, -1]))
        ingest_time = event_time + timedelta(hours=rng.choice([0, 0, 0, 70]))
        change_type = rng.choice(["add"] * 8 + ["remove"] * 6 + ["ADD", "", None])
        link = (maybe_null(page_ids[src]), maybe_null(0), maybe_null(target_ids[dst]))
        link_changes.append((change_id, event_time, ingest_time, change_type, *link))
    link_changes += rng.sample(link_changes, 30)

    edge_list = [
        (maybe_null(page_ids[src]), maybe_null(page_ids[dst % n_pages]))
        for src, dst in edges[::3]
    ]
    edge_list += [(10**6, 10**6), (10**7, None), (None, None)]
    edge_list += [edge[::-1] for edge in edge_list[:9]]

    dump = dict(zip(DUMP_KINDS, (page, linktarget, redirect, pagelinks)))
    return {
        **{f"wiki_{kind}": rows for kind, rows in dump.items()},
        "link_changes": link_changes,
        "edge_list": edge_list,
        "json_dump": _make_json_files(dump),
        "page_topics": [
            (page_id, maybe_null(rng.choice("ab")))
            for page_id in [*page_ids[::2], 10**6]
        ],
    }


def _make_json_files(dump: dict[str, list[tuple]]) -> list[tuple]:
    files = [
        ("other", "category", "[]"),
        ("no body", "page", None),
        ("blank", "page", ""),
    ]
    for kind, rows in dump.items():
        records = [dict(zip(DUMP_KINDS[kind].names, row)) for row in rows]
        files += [
            (f"_{kind}/a+b %.json", kind, json.dumps(records[::2], indent=1)),
            (f".{kind}", kind, json.dumps(records[1::2], ensure_ascii=False)),
            (f"{kind} again", kind, json.dumps([{"extra": [1]}, *records[:5]])),
            (f"{kind} cut off", kind, json.dumps(records)[:-9]),
            (f"{kind} mistyped", kind, json.dumps([{DUMP_KINDS[kind].names[0]: "7"}])),
        ]
    return files
