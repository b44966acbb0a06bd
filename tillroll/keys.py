"""Key columns shared across the library."""

STORE_ITEM_KEY = ("store_id", "item_id")
PRICE_KEY = (*STORE_ITEM_KEY, "week")

STORE_ITEM_NOT_NULL = "(store_id is not null and item_id is not null)"
