"""Load balancing of training steps across devices to avoid stragglers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.ordering import with_row_number


def balance_steps(sequences: DataFrame, devices: int, device_tokens: int) -> DataFrame:
    """Assign each ``sequence_id`` a ``step`` (0-based within its ``context``) and a ``device``.

    Each device gets as many sequences as fit in ``device_tokens``, and at least one, so steps have
    the same token count across tiers. Attention cost is quadratic in piece length, so sequences are
    ranked by cost across the corpus, and each step assigns a consecutive range of them to devices
    in snake order. Ties are broken by ``sequence_id``, and only a tier's last step can be partial.
    For training, shuffle the steps rather than the sequences.
    """
    costs = sequences.select("sequence_id", "context", "cost")
    ranked = with_row_number(
        costs, ["context"], [F.desc("cost"), "sequence_id"], "number"
    )
    step_size = f"({devices} * greatest({device_tokens} DIV context, 1))"
    snake_position = F.expr(f"(number - 1) % {step_size} % {2 * devices}")
    return ranked.select(
        "sequence_id",
        "context",
        F.expr(f"(number - 1) DIV {step_size}").alias("step"),
        F.least(snake_position, 2 * devices - 1 - snake_position)
        .cast("int")
        .alias("device"),
    )
