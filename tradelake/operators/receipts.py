"""Build normalized execution receipts from order requests and raw broker responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, to_json, when

from tradelake.functions.json_text import (
    integer_field,
    json_object,
    number_field,
    string_field,
)
from tradelake.functions.numbers import zero_if_null, finite_positive_or_null
from tradelake.functions.trading import choose_by_side, side_to_order_type, ticket

# Broker return codes for accepted requests, mapped to receipt statuses.
ACCEPTED_RETCODES = {10008: "placed", 10009: "filled", 10010: "partial_fill"}

_REQUEST_FIELDS = (
    "symbol",
    "side",
    "volume",
    "price",
    "sl_ratio",
    "tp_ratio",
    "position_id",
    "magic",
)
_REPLY_FIELDS = (
    "retcode",
    "order",
    "deal",
    "position",
    "magic",
    "volume",
    "price",
    "comment",
)


def with_parsed_reply(requests: DataFrame) -> DataFrame:
    """Add the parsed ``reply`` and its ``retcode``. Both are null for dry runs without an error."""
    should_parse = ~col("dry_run") | isnotnull("error")
    parsed_df = requests.withColumn(
        "reply", json_object(when(should_parse, col("response")), _REPLY_FIELDS)
    )
    return parsed_df.withColumn("retcode", integer_field(col("reply")["retcode"]))


def execution_receipts(requests: DataFrame) -> DataFrame:
    """Return one receipt per request, with the ``request`` and ``response`` as JSON strings.

    Fill details come only from the broker's reply, because an accepted order may not be filled as requested.
    """
    reply, retcode = col("reply"), col("retcode")
    broker_status = coalesce(
        *[when(retcode == code, name) for code, name in ACCEPTED_RETCODES.items()],
        lit("rejected"),
    )
    status = (
        when(isnotnull("error"), "failed")
        .when(col("dry_run"), "dry_run")
        .when(reply.isNull(), "failed")
        .when(retcode.isNull(), "malformed")
        .otherwise(broker_status)
    )
    integer_cols = {
        f"_{name}": integer_field(reply[name])
        for name in ("order", "deal", "position", "magic")
    }
    numeric_cols = {
        f"_{name}": number_field(reply[name]) for name in ("volume", "price")
    }
    return (
        with_parsed_reply(requests)
        .withColumns(integer_cols | numeric_cols)
        .select(
            "request_id",
            "login",
            status.alias("status"),
            "symbol",
            choose_by_side(side_to_order_type("side"), lit("BUY"), lit("SELL")).alias(
                "order_side"
            ),
            retcode,
            zero_if_null(finite_positive_or_null("volume")).alias("requested_volume"),
            finite_positive_or_null("_volume").alias("filled_volume"),
            finite_positive_or_null("price").alias("request_price"),
            finite_positive_or_null("_price").alias("filled_price"),
            ticket("_order").alias("order_ticket"),
            ticket("_deal").alias("deal_ticket"),
            coalesce(ticket("_position"), ticket("position_id")).alias("position_id"),
            coalesce("_magic", "magic").alias("magic"),
            coalesce("error", string_field(reply["comment"])).alias("comment"),
            "dry_run",
            to_json(struct(*_REQUEST_FIELDS)).alias("request"),
            when(reply.isNotNull(), col("response")).alias("response"),
        )
    )
