"""Declared schemas and the shared column layout of the card-transaction tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Numeric columns shared by the real and the synthetic table, in stored order.
NUMERIC_COLUMNS: list[str] = ["Time"] + [f"V{i}" for i in range(1, 29)] + ["Amount"]
# Categorical columns shared by both tables, in stored order.
CATEGORICAL_COLUMNS: list[str] = ["entry_mode", "Class"]
SHARED_COLUMNS: list[str] = NUMERIC_COLUMNS + CATEGORICAL_COLUMNS
LABEL = "Class"
# Class value 1 is fraud; every other non-NULL value is legitimate.
FRAUD_LABEL = 1
FRAUD_NAME = "Fraud"
LEGIT_NAME = "Legitimate"


def _shared_fields() -> list[T.StructField]:
    fields = [T.StructField(c, T.DoubleType(), True) for c in NUMERIC_COLUMNS]
    fields.append(T.StructField("entry_mode", T.StringType(), True))
    fields.append(T.StructField("Class", T.IntegerType(), True))
    return fields


CARD_TXN = T.StructType(
    [
        T.StructField("txn_id", T.LongType(), True),
        T.StructField("merchant_id", T.LongType(), True),
        T.StructField("loaded_at", T.TimestampNTZType(), True),
    ]
    + _shared_fields()
)

SYNTH_TXN = T.StructType(
    [
        T.StructField("synth_id", T.LongType(), True),
        T.StructField("run_id", T.LongType(), True),
    ]
    + _shared_fields()
)

# Layout of rows sampled by a synthesizer: an id and the modelled columns.
SAMPLE = T.StructType([T.StructField("synth_id", T.LongType(), False)] + _shared_fields())

TXN_PREDICTIONS = T.StructType(
    [
        T.StructField("txn_id", T.LongType(), True),
        T.StructField("model_name", T.StringType(), True),
        T.StructField("actual", T.IntegerType(), True),
        T.StructField("predicted", T.IntegerType(), True),
        T.StructField("score", T.DoubleType(), True),
    ]
)

SYNTH_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("model_family", T.StringType(), True),
        T.StructField("random_state", T.LongType(), True),
        T.StructField("epochs", T.IntegerType(), True),
        T.StructField("batch_size", T.IntegerType(), True),
        T.StructField("embedding_dim", T.IntegerType(), True),
        T.StructField("requested_rows", T.LongType(), True),
        T.StructField(
            "conditions",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("class_label", T.IntegerType(), True),
                        T.StructField("num_rows", T.LongType(), True),
                    ]
                )
            ),
            True,
        ),
        T.StructField("status", T.StringType(), True),
        T.StructField("started_at", T.TimestampNTZType(), True),
        T.StructField("finished_at", T.TimestampNTZType(), True),
        T.StructField("notes", T.StringType(), True),
    ]
)

COLUMN_OVERRIDES = T.StructType(
    [
        T.StructField("column_name", T.StringType(), True),
        T.StructField("sdtype", T.StringType(), True),
        T.StructField("role", T.StringType(), True),
        T.StructField("updated_at", T.TimestampNTZType(), True),
    ]
)

SAMPLE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("class_label", T.IntegerType(), True),
        T.StructField("num_rows", T.LongType(), True),
        T.StructField("amount_min", T.DoubleType(), True),
        T.StructField("amount_max", T.DoubleType(), True),
        T.StructField("requested_at", T.TimestampNTZType(), True),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "card_txn": CARD_TXN,
    "synth_txn": SYNTH_TXN,
    "txn_predictions": TXN_PREDICTIONS,
    "synth_runs": SYNTH_RUNS,
    "column_overrides": COLUMN_OVERRIDES,
    "sample_requests": SAMPLE_REQUESTS,
}


def with_field(schema: T.StructType, name: str, type_name: str) -> T.StructType:
    """A copy of ``schema`` with one more nullable field (StructType.add would change it in place)."""
    return T.StructType(list(schema.fields) + [T.StructField(name, T.DataType.fromDDL(type_name), True)])
