"""Observation coverage of polygon areas on a fine pixel grid.

Pixels are never enumerated individually. Polygons are rasterized with a scanline algorithm, from the points where
their edges cross each pixel row, and both areas and observations are represented as 64-pixel bitmasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.columns import integers_between, term
from pulsegrid.functions.geometry import Edge
from pulsegrid.functions.grid import cell_index, index_sql
from pulsegrid.functions.measures import is_quality_shot
from pulsegrid.operators.areas import IS_POLYGON
from pulsegrid.staging import materialize, spread


def area_coverage(
    points: DataFrame, areas: DataFrame, pixel_size: float = 0.01
) -> DataFrame:
    """Count the pixels whose centres lie in each polygon area, and how many of them contain a quality shot."""
    polygons = materialize(areas.where(IS_POLYGON).select("area_id", "parts"))
    observed_masks = (
        points.where(is_quality_shot())
        .select(
            cell_index("latitude", pixel_size).alias("row"),
            cell_index("longitude", pixel_size).alias("pixel"),
        )
        .groupBy("row", F.shiftright("pixel", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(pixel & 63)))").alias("seen"))
    )
    start_mask = "shiftleft(-1L, int(greatest(first - word * 64, 0)))"
    end_mask = "shiftrightunsigned(-1L, int(greatest(word * 64 + 63 - last, 0)))"
    area_masks = (
        pixel_spans(polygons, pixel_size)
        .withColumn(
            "word",
            F.explode(F.sequence(F.shiftright("first", 6), F.shiftright("last", 6))),
        )
        .groupBy("area_id", "row", "word")
        .agg(F.expr(f"bit_or({start_mask} & {end_mask})").alias("inside"))
    )
    counts = (
        area_masks.join(observed_masks, ["row", "word"], "left")
        .groupBy("area_id")
        .agg(
            F.sum(F.bit_count("inside")).alias("n_pixels"),
            F.sum(F.bit_count(F.col("inside").bitwiseAND(F.col("seen")))).alias(
                "n_observed"
            ),
        )
    )
    all_area_counts = (
        polygons.select("area_id").join(counts, "area_id", "left").fillna(0)
    )
    return all_area_counts.withColumn(
        "coverage", F.try_divide("n_observed", "n_pixels")
    )


def pixel_spans(polygons: DataFrame, pixel_size: float) -> DataFrame:
    """Return pixel spans (``first`` to ``last`` in a ``row``) whose centres lie in each area. Spans may overlap."""
    edge = Edge(*Edge._fields)
    edge_box = edge.box()

    def centre_sql(index: str) -> str:
        return f"({index} + 0.5D) * {term(pixel_size)}"

    def first_pixel_sql(low: str) -> str:
        return f"{index_sql(low, pixel_size)} + int({centre_sql(index_sql(low, pixel_size))} < {low})"

    def last_pixel_sql(high: str) -> str:
        return f"{index_sql(high, pixel_size)} - int({centre_sql(index_sql(high, pixel_size))} > {high})"

    # Only the pixel centre nearest to a crossing is ambiguous, and the exact orientation test resolves it.
    crossings = (
        polygons.selectExpr("area_id", "posexplode(parts) AS (part, edges)")
        .selectExpr("area_id", "part", "inline(edges)")
        .withColumn(
            "row",
            F.explode(
                integers_between(
                    first_pixel_sql(edge_box.ymin), last_pixel_sql(edge_box.ymax)
                )
            ),
        )
        .withColumn("y", F.expr(centre_sql("row")))
        .withColumn(
            "pixel",
            cell_index("x1 + (x2 - x1) * try_divide(y - y1, y2 - y1)", pixel_size),
        )
        .withColumn("x", F.expr(centre_sql("pixel")))
        .withColumn("side", F.expr(edge.side("x", "y")))
    )
    scanline_events = crossings.selectExpr(
        "area_id",
        "part",
        "row",
        f"IF(y < {edge_box.ymax}, pixel + int(side != 0 AND (side > 0) = (y2 > y1)), NULL) AS flip",
        f"""CASE WHEN y1 = y2 THEN struct({first_pixel_sql(edge_box.xmin)} AS first, {last_pixel_sql(edge_box.xmax)} AS last)
                 WHEN side = 0 AND x >= {edge_box.xmin} AND x <= {edge_box.xmax} THEN struct(pixel AS first, pixel AS last)
            END AS on_edge""",
    )

    # Even-odd rule: from west to east, a scanline enters the polygon at each odd crossing and exits at the next.
    scanline_window = "OVER (PARTITION BY area_id, row, part ORDER BY flip NULLS LAST)"
    interior_span = f"IF(row_number() {scanline_window} % 2 = 1, struct(flip AS first, lead(flip) {scanline_window} - 1 AS last), NULL)"
    return (
        spread(scanline_events, "area_id", "row")
        .withColumn("inside", F.expr(interior_span))
        .selectExpr("area_id", "row", "inline(array(inside, on_edge))")
        .where("first <= last")
    )
