"""Declared schemas of the queue message bodies and stored tables.

Numbers inside message bodies arrive as text (sometimes as bare JSON
numbers); they are declared as strings here and parsed with the tolerant
helpers of :mod:`marketlens.functions`.
"""

from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

CANDLE_FIELDS = ["start", "open", "high", "low", "close", "volume"]

# The eight order numbers used as features, in feature order (index 1..8).
ORDER_FEATURES = [
    "average_filled_price",
    "filled_value",
    "outstanding_hold_amount",
    "total_fees",
    "total_value_after_fees",
    "number_of_fills",
    "fee",
    "filled_size",
]

CANDLE_STRUCT = StructType([StructField(f, StringType()) for f in CANDLE_FIELDS])
ORDER_STRUCT = StructType([StructField(f, StringType()) for f in [*ORDER_FEATURES, "side"]])

COLLECT_ENVELOPE = StructType(
    [
        StructField("provider", StringType()),
        StructField("product_id", StringType()),
        StructField("correlation_id", StringType()),
        StructField("data_collection_type", StringType()),
        StructField("candle_sticks", ArrayType(CANDLE_STRUCT)),
        StructField("entry_positions", ArrayType(ORDER_STRUCT)),
        StructField("exit_positions", ArrayType(ORDER_STRUCT)),
    ]
)

PROMPT_REQUEST = StructType(
    [
        StructField("correlation_id", StringType()),
        StructField("product_id", StringType()),
        StructField("prompt", StringType()),
    ]
)

TASK_MESSAGE = StructType(
    [
        StructField("provider", StringType()),
        StructField("product_id", StringType()),
        StructField("correlation_id", StringType()),
        StructField("action", StringType()),
        StructField("data_type", StringType()),
        StructField("hyperparameters", MapType(StringType(), StringType())),
        StructField("model_class", StringType()),
        StructField("model_version", StringType()),
    ]
)
