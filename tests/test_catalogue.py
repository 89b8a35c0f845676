"""Categories, product attributes and catalogue completeness on rows with known answers."""

import datetime as dt
from decimal import Decimal

from tillroll import catalogue

T0 = dt.datetime(2024, 3, 1)


def test_category_paths_with_a_missing_parent_and_a_circle(spark):
    rows = [("a", "Food", None), ("b", "Hot", "a"), ("c", "Soup", "b"), ("d", "Lost", "gone"), ("e", "Found", "d"), ("x", "X", "y"), ("y", "Y", "x")]
    got = {r.category_id: (r.parent_category_name, r.depth, r.path, r.is_top_level, r.has_orphaned_parent)
           for r in catalogue.dim_category(spark.createDataFrame(rows, "category_id string, category_name string, parent_category_id string")).collect()}
    assert got == {
        "a": (None, 1, "Food", True, False), "b": ("Food", 2, "Food > Hot", False, False), "c": ("Hot", 3, "Food > Hot > Soup", False, False),
        "d": (None, 1, "Lost", False, True), "e": ("Lost", 2, "Lost > Found", False, False),
        "x": ("Y", None, None, False, False), "y": ("X", None, None, False, False),
    }


def test_every_product_version_has_todays_brand_and_attributes(spark):
    rows = [("p1", "calories", "120"), ("p1", "calories", "95"), ("p1", "vegetarian", "true"), ("p1", "colour", "red"), ("p2", "spice_level", "hot"), ("p3", "colour", "red")]
    attributes = catalogue.int_product_attributes(spark.createDataFrame(rows, "product_id string, attribute_name string, attribute_value string"))
    # As text "95" is the larger value; text that is no number gives none.
    assert {r.product_id: tuple(r)[1:] for r in attributes.collect()} == {"p1": (True, None, 95, None), "p2": (None, None, None, None)}
    history = spark.createDataFrame([("p1", "Tee", T0), ("p1", "Tea", None), ("p4", "Bun", None)], "product_id string, product_name string, valid_to timestamp_ntz")
    brands = spark.createDataFrame([("p1", "b1")], "product_id string, brand_id string")
    got = {(r.product_name, r.brand_id, r.calories, r.is_current) for r in catalogue.dim_product(history, brands, attributes).collect()}
    assert got == {("Tee", "b1", 95, False), ("Tea", "b1", 95, True), ("Bun", None, None, True)}


def test_only_published_reviews_rate_a_product(spark):
    rows = [("p1", "published", 5), ("p1", "published", 4), ("p1", "published", 1), ("p1", "rejected", 1), ("p2", "pending", 5), ("p3", "published", None)]
    got = catalogue.dim_product_rating(spark.createDataFrame(rows, "product_id string, status string, rating long")).collect()
    assert {r.product_id: tuple(r)[1:] for r in got} == {"p1": (3, 3.33, 2, 1), "p3": (1, None, 0, 0)}


def test_gaps_of_a_listing(spark):
    products = spark.createDataFrame(
        [("p1", "Tea", "green", Decimal("2.00"), None), ("p1", "Tee", "", None, T0), ("p2", "Bun", "  ", Decimal("1.00"), None), ("p3", "Pie", None, None, None)],
        "product_id string, product_name string, product_description string, product_price decimal(18,2), valid_to timestamp_ntz",
    ).selectExpr("*", "'food' AS product_type")
    images = spark.createDataFrame([("p1",), ("p1",), ("p2",)], "product_id string")
    brands = spark.createDataFrame([("p1", "b1"), ("p2", None)], "product_id string, brand_id string")
    categories = spark.createDataFrame([("p1",), ("p1",)], "product_id string")
    positions = spark.createDataFrame([("p1", 3), ("p1", -1), ("p2", 2), ("p2", -2)], "product_id string, quantity_available long")
    got = {r.product_id: (r.has_description, r.has_image, r.has_brand, r.has_category, r.is_missing_price, r.is_out_of_stock, r.is_complete)
           for r in catalogue.mart_catalogue_health(products, images, brands, categories, positions).collect()}
    assert got == {"p1": (True, True, True, True, False, False, True), "p2": (False, True, False, False, False, True, False), "p3": (False, False, False, False, True, True, False)}
