"""Shared helpers for conversation operators, which work on a table with one row per turn."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from fleetfuel.llm.texts import sanitize_text

DIGEST_BYTES = 16


@dataclass(frozen=True)
class TurnColumns:
    """Input column names for the conversation ID and turn number (both integers), the role and the text."""

    conversation: str = "conv_id"
    turn: str = "turn"
    role: str = "role"
    text: str = "text"

    def ids(self, df: DataFrame) -> DataFrame:
        """Select the non-null conversation IDs as ``conv_id``."""
        return df.select(col(self.conversation).cast("long").alias("conv_id")).dropna()

    def turns(self, df: DataFrame) -> DataFrame:
        """Normalize to ``conv_id``, ``turn``, ``role`` and ``text``, dropping rows with a null conversation ID."""
        key_columns = (
            col(name).cast("long") for name in (self.conversation, self.turn)
        )
        turns_df = df.select(
            *key_columns, sanitize_text(self.role), sanitize_text(self.text)
        ).toDF("conv_id", "turn", "role", "text")
        return turns_df.dropna(subset="conv_id")


def turn_digest() -> Column:
    """Hash a turn's role and text to ``DIGEST_BYTES`` bytes, so turns can be compared without shuffling their text."""
    return expr(
        f"unhex(left(sha2(concat(length(role), ':', role, text), 256), {2 * DIGEST_BYTES}))"
    )
