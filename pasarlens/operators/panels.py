"""The dashboard's panels and map over one selection of listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pasarlens.operators import geo, market


def panel_rows(panel: DataFrame, name: str, label: str, position: str | None = None) -> DataFrame:
    place = F.col(position) if position else F.lit(None)
    return panel.select(F.lit(name).alias("panel"), F.col(label).alias("label"), "listings", "units",
                        place.cast("int").alias("position"))


def dashboard_panels(products: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """(panel, label, listings, units, position) of the subcategory, price, city and province panels."""
    return (panel_rows(market.subcategory_demand(products), "subcategory", "subcategory", "rank")
            .unionByName(panel_rows(market.price_range_demand(products), "price_range", "price_range", "band_order"))
            .unionByName(panel_rows(market.top_cities(products), "city", "shop_location", "rank"))
            .unionByName(panel_rows(geo.province_rollup(products, gazetteer), "province", "province")))
