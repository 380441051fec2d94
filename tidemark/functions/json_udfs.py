"""Arrow-batched pandas UDFs around the JSON text helpers.

Each UDF receives a batch of texts as a pandas Series and calls the small
per-text helper of ``tidemark.functions.json_text``; Spark partitions and
shuffles the work around it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.json_text import is_compact, json_type, parse_sync_body

ITEM_TYPE = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)

PARSED_BODY_TYPE = T.StructType(
    [
        T.StructField("last_synced_id", T.LongType()),
        T.StructField("items", T.ArrayType(ITEM_TYPE)),
        T.StructField("parse_error", T.StringType()),
    ]
)

KEY_SHAPE_TYPE = T.StructType(
    [T.StructField("key_type", T.StringType()), T.StructField("compact", T.BooleanType())]
)


@F.pandas_udf(PARSED_BODY_TYPE)
def parse_body(bodies: pd.Series) -> pd.DataFrame:
    """Parse sync request bodies into cursor, items and an error text."""
    cursors, items, errors = [], [], []
    for body in bodies:
        cursor, parsed_items, error = parse_sync_body(body)
        cursors.append(cursor)
        items.append(
            None
            if parsed_items is None
            else [{"key": k, "value": v} for k, v in parsed_items]
        )
        errors.append(error)
    return pd.DataFrame(
        {
            "last_synced_id": pd.array(cursors, dtype="Int64"),
            "items": items,
            "parse_error": errors,
        }
    )


@F.pandas_udf(T.StringType())
def json_type_of(texts: pd.Series) -> pd.Series:
    """JSON type name of each text, ``invalid`` when it is not JSON."""
    return texts.map(json_type, na_action="ignore")


@F.pandas_udf(KEY_SHAPE_TYPE)
def key_shape(texts: pd.Series) -> pd.DataFrame:
    """JSON type and compactness of each key text."""
    kinds = [json_type(t) if t is not None else None for t in texts]
    compact = [is_compact(t) if t is not None else None for t in texts]
    return pd.DataFrame({"key_type": kinds, "compact": pd.array(compact, dtype="boolean")})
