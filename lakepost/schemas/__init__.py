"""Record schema classes and the four schemas bundled with the library."""

from lakepost.schemas.records import Field, RecordSchema

CARD_NULLABLE = RecordSchema.bundled("card_nullable")
CARD_REQUIRED = RecordSchema.bundled("card_required").within(CARD_NULLABLE)
CARD_TAP = RecordSchema.bundled("card_tap").sent_like(CARD_NULLABLE)
SCORE = RecordSchema.bundled("score")

BUNDLED = {
    "card_nullable": CARD_NULLABLE,
    "card_required": CARD_REQUIRED,
    "card_tap": CARD_TAP,
    "score": SCORE,
}

__all__ = [
    "BUNDLED",
    "CARD_NULLABLE",
    "CARD_REQUIRED",
    "CARD_TAP",
    "SCORE",
    "Field",
    "RecordSchema",
]
