"""Helpers for building raw test rows and writing them to a data directory. Omitted fields are null."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.sources import schemas
from tillwise.sources.tables import table_path

BASE_TIME = datetime(2026, 1, 5, 12)


def timestamp_at(**offset) -> str:
    """Return the ISO 8601 timestamp at the given offset from ``BASE_TIME``."""
    return (BASE_TIME + timedelta(**offset)).isoformat()


def make_line_item(product_id, quantity=1, subtotal=10.0, **fields) -> dict:
    return {
        "product_id": product_id,
        "quantity": quantity,
        "subtotal": subtotal,
        **fields,
    }


def order(transaction_id, user_id="u1", total=10.0, **fields) -> dict:
    defaults = {"timestamp": timestamp_at(), "status": "completed"}
    return {
        "transaction_id": transaction_id,
        "user_id": user_id,
        "total": total,
        **defaults,
        **fields,
    }


def view(page_type="product_detail", product_id=None, **fields) -> dict:
    return {
        "timestamp": timestamp_at(),
        "page_type": page_type,
        "product_id": product_id,
        **fields,
    }


def session(session_id, user_id="u1", **fields) -> dict:
    return {
        "session_id": session_id,
        "user_id": user_id,
        "start_time": timestamp_at(),
        **fields,
    }


def make_view_sessions(*product_lists) -> list[dict]:
    """Build one session per list of viewed products."""
    return [
        session(f"s{i}", viewed_products=products)
        for i, products in enumerate(product_lists)
    ]


def user(user_id, state=None) -> dict:
    return {"user_id": user_id, "geo_data": {"state": state}}


def event(event_id, event_type, minutes, delay=0, **fields) -> dict:
    """Build an event for session s1 that occurs ``minutes`` after ``BASE_TIME`` and arrives ``delay`` minutes later."""
    event_time = BASE_TIME.replace(tzinfo=timezone.utc) + timedelta(minutes=minutes)
    defaults = {
        "session_id": "s1",
        "user_id": "u1",
        "event_time": event_time,
        "received_at": event_time + timedelta(minutes=delay),
    }
    return {"event_id": event_id, "event_type": event_type, **defaults, **fields}


def append_parquet_file(folder, table: str, rows: list[dict]) -> None:
    """Append the rows to a table as a new Parquet part file."""
    table_dir = Path(table_path(folder, table))
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(schemas.BY_TABLE[table]))
    file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / file_name)


def write_tables(folder, **tables: list[dict]) -> str:
    """Write every raw table, empty unless rows are given, and return the directory path."""
    for table in schemas.BY_TABLE:
        append_parquet_file(folder, table, tables.get(table, []))
    return str(folder)
