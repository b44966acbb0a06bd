"""The twelve aggregation levels formed by crossing the store and product hierarchies."""

from pyspark.sql import DataFrame

# Maps each level to its grouping column. The top levels have a single group and no column.
GEO_LEVELS = {"chain": None, "state": "state_id", "store": "store_id"}
PRODUCT_LEVELS = {
    "all": None,
    "category": "cat_id",
    "department": "dept_id",
    "item": "item_id",
}

NODE = ("geo_level", "product_level", "geo_id", "product_id")
PARENT_IDS = ("state_id", "cat_id", "dept_id")


def explode_hierarchy_levels(df: DataFrame) -> DataFrame:
    """Explode each row into twelve, one per level, with ``NODE`` columns identifying its group."""
    for prefix, levels in (("geo", GEO_LEVELS), ("product", PRODUCT_LEVELS)):
        stack_args = ", ".join(
            f"'{level}', string({column or 'null'})" for level, column in levels.items()
        )
        stack_sql = (
            f"stack({len(levels)}, {stack_args}) as ({prefix}_level, {prefix}_id)"
        )
        df = df.selectExpr("*", stack_sql)
    return df
