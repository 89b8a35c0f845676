"""Catalogue: categories, product attributes, the product dimension, ratings and catalogue health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources import checkpointed

# Attributes pivoted into columns, with the type each is cast to after the pivot.
PRODUCT_ATTRIBUTES = {"vegetarian": "boolean", "spice_level": "bigint", "calories": "bigint", "allergens": "string"}


def dim_category(categories: DataFrame) -> DataFrame:
    """Each category with its parent's name, its depth and its path of names from the top.

    A category whose parent does not exist starts a path of its own and is flagged, as are
    the members of a circle of parents, which have no path. The table is walked level by
    level from the top, once per level.
    """
    known = categories.select(F.col("category_id").alias("_pid"), F.col("category_name").alias("parent_category_name"))
    rows = categories.join(known, categories["parent_category_id"] == known["_pid"], "left").select(
        "category_id", "category_name", "parent_category_id", "parent_category_name",
        F.col("parent_category_id").isNull().alias("is_top_level"),
        (F.col("parent_category_id").isNotNull() & F.col("_pid").isNull()).alias("has_orphaned_parent"),
    )
    top = rows.filter("is_top_level OR has_orphaned_parent")
    level = checkpointed(top.select("category_id", F.lit(1).alias("depth"), F.array("category_name").alias("path")))
    placed = level
    while not level.isEmpty():
        above = level.select(F.col("category_id").alias("parent_category_id"), "depth", "path")
        level = checkpointed(rows.join(above, "parent_category_id").select(
            "category_id", (F.col("depth") + 1).alias("depth"), F.array_append("path", F.col("category_name")).alias("path")
        ))
        placed = placed.unionByName(level)
    return rows.join(placed, "category_id", "left").withColumn("path", F.array_join("path", " > "))


def int_product_attributes(attributes: DataFrame) -> DataFrame:
    """One row per product, one column per listed attribute; the text maximum settles duplicates."""
    names = list(PRODUCT_ATTRIBUTES)
    p = attributes.filter(F.col("attribute_name").isin(names)).groupBy("product_id").pivot("attribute_name", names).agg(
        F.max("attribute_value")
    )
    return p.select("product_id", *[F.col(n).try_cast(t).alias(n) for n, t in PRODUCT_ATTRIBUTES.items()])


def dim_product(product_history: DataFrame, product_brands: DataFrame, attributes: DataFrame) -> DataFrame:
    """Product versions with today's brand and attributes on every version."""
    return (
        product_history.join(product_brands.select("product_id", "brand_id"), "product_id", "left")
        .join(attributes, "product_id", "left")
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def dim_product_rating(reviews: DataFrame) -> DataFrame:
    """Published reviews per product: count, mean rating, positive (>= 4) and negative (<= 2)."""
    return (
        reviews.filter(F.col("status") == "published")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.round(F.avg("rating"), 2).alias("avg_rating"),
            F.count_if(F.col("rating") >= 4).alias("positive_reviews"),
            F.count_if(F.col("rating") <= 2).alias("negative_reviews"),
        )
    )


def mart_catalogue_health(
    products: DataFrame, images: DataFrame, product_brands: DataFrame, category_map: DataFrame, positions: DataFrame
) -> DataFrame:
    """Per current product: description, image, brand, category and price present; out of stock.

    Existence flags are left joins to distinct keys, so no product row is multiplied.
    """
    cur = products.filter(F.col("valid_to").isNull()) if "valid_to" in products.columns else products
    img = images.select("product_id").distinct().withColumn("has_image", F.lit(True))
    br = product_brands.filter(F.col("brand_id").isNotNull()).select("product_id").distinct().withColumn("has_brand", F.lit(True))
    cat = category_map.select("product_id").distinct().withColumn("has_category", F.lit(True))
    stock = positions.groupBy("product_id").agg(F.sum("quantity_available").alias("available"))
    j = cur.join(img, "product_id", "left").join(br, "product_id", "left").join(cat, "product_id", "left").join(stock, "product_id", "left")
    return j.select(
        "product_id", "product_name", "product_type",
        (F.coalesce(F.length(F.trim("product_description")), F.lit(0)) > 0).alias("has_description"),
        F.coalesce("has_image", F.lit(False)).alias("has_image"),
        F.coalesce("has_brand", F.lit(False)).alias("has_brand"),
        F.coalesce("has_category", F.lit(False)).alias("has_category"),
        F.col("product_price").isNull().alias("is_missing_price"),
        (F.col("available").isNull() | (F.col("available") <= 0)).alias("is_out_of_stock"),
    ).withColumn(
        "is_complete",
        F.col("has_description") & F.col("has_image") & F.col("has_brand") & F.col("has_category") & ~F.col("is_missing_price"),
    )
