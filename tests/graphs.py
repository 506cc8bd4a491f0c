"""Small graphs written as Parquet tables for tests.

The hand-worked graph is invented: compounds, genes, diseases and anatomy with
made-up names, chosen so each repurposing rule is exercised once.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

HAND_NODES = [
    ("Compound::C1", "Alphazine", "Compound"),
    ("Compound::C2", "Beta acid", "Compound"),
    ("Compound::C3", "Gammol", "Compound"),
    ("Compound::C4", "Gammol", "Compound"),
    ("Compound::C5", "Deltane", "Compound"),
    ("Compound::C6", "Idlex", "Compound"),
    ("Compound::C7", "Curin", "Compound"),
    ("Gene::1", "GA", "Gene"),
    ("Gene::2", "GB", "Gene"),
    ("Gene::3", "GC", "Gene"),
    ("Disease::DOID:1", "first disease", "Disease"),
    ("Disease::DOID:2", "second disease", "Disease"),
    ("Disease::DOID:3", "lonely disease", "Disease"),
    ("Anatomy::U:1", "left lobe", "Anatomy"),
    ("Anatomy::U:2", "skin", "Anatomy"),
    ("Side Effect::S1", "dry mouth", "Side Effect"),
]

HAND_EDGES = [
    ("Compound::C1", "CuG", "Gene::1"),
    ("Compound::C1", "CuG", "Gene::1"),
    ("Compound::C1", "CbG", "Gene::1"),
    ("Compound::C1", "CdG", "Gene::2"),
    ("Compound::C1", "CbG", "Gene::3"),
    ("Compound::C2", "CuG", "Gene::1"),
    ("Compound::C2", "CuG", "Gene::2"),
    ("Compound::C3", "CdG", "Gene::2"),
    ("Compound::C4", "CdG", "Gene::2"),
    ("Compound::C7", "CuG", "Gene::1"),
    ("Compound::C9", "CbG", "Gene::1"),
    ("Compound::C9", "CbG", "Gene::2"),
    ("Compound::C1", "CtD", "Disease::DOID:1"),
    ("Compound::C1", "CpD", "Disease::DOID:1"),
    ("Compound::C2", "CpD", "Disease::DOID:1"),
    ("Compound::C5", "CtD", "Disease::DOID:1"),
    ("Compound::C7", "CtD", "Disease::DOID:1"),
    ("Compound::C3", "CtD", "Disease::DOID:2"),
    ("Compound::C3", "CpD", "Disease::DOID:2"),
    ("Compound::C4", "CpD", "Disease::DOID:2"),
    ("Disease::DOID:1", "DaG", "Gene::1"),
    ("Disease::DOID:1", "DaG", "Gene::3"),
    ("Disease::DOID:1", "DlA", "Anatomy::U:1"),
    ("Disease::DOID:1", "DlA", "Anatomy::U:2"),
    ("Disease::DOID:2", "DlA", "Anatomy::U:2"),
    ("Anatomy::U:1", "AdG", "Gene::1"),
    ("Anatomy::U:2", "AuG", "Gene::2"),
    ("Disease::DOID:1", "DdG", "Gene::1"),
    ("Disease::DOID:2", "DuG", "Gene::2"),
    ("Compound::C1", "CcSE", "Side Effect::S1"),
]


def write_graph(folder: str, nodes, edges, edge_files: int = 1, **tables) -> str:
    """Writes ``kg_nodes``, ``kg_edges`` and any extra tables (name -> pyarrow.Table).

    With ``edge_files`` > 1 the edge table is a folder of that many part files, so
    Spark reads it with several tasks.
    """
    os.makedirs(folder, exist_ok=True)
    pq.write_table(
        pa.table({k: [n[i] for n in nodes] for i, k in enumerate(("id", "name", "kind"))},
                 schema=pa.schema([("id", pa.string()), ("name", pa.string()), ("kind", pa.string())])),
        os.path.join(folder, "kg_nodes.parquet"),
    )
    edge_schema = pa.schema([("source", pa.string()), ("metaedge", pa.string()), ("target", pa.string())])
    if edge_files == 1:
        parts = {os.path.join(folder, "kg_edges.parquet"): edges}
    else:
        os.makedirs(os.path.join(folder, "kg_edges.parquet"), exist_ok=True)
        parts = {
            os.path.join(folder, "kg_edges.parquet", f"part-{i:05d}.parquet"): edges[i::edge_files]
            for i in range(edge_files)
        }
    for path, rows in parts.items():
        pq.write_table(
            pa.table({k: [e[i] for e in rows] for i, k in enumerate(("source", "metaedge", "target"))},
                     schema=edge_schema),
            path,
        )
    for name, table in tables.items():
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder


def requests_table(raw_ids, route="profile") -> pa.Table:
    import datetime as dt

    t0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    n = len(raw_ids)
    return pa.table(
        {
            "request_id": list(range(n)),
            "disease_id": list(raw_ids),
            "route": [route] * n,
            "requested_at": [t0 + dt.timedelta(minutes=i) for i in range(n)],
            "received_at": [t0 + dt.timedelta(minutes=i, seconds=1) for i in range(n)],
        },
        schema=pa.schema([
            ("request_id", pa.int64()), ("disease_id", pa.string()), ("route", pa.string()),
            ("requested_at", pa.timestamp("us", tz="UTC")), ("received_at", pa.timestamp("us", tz="UTC")),
        ]),
    )
