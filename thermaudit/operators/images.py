"""Photo keys of inspection steps.

A photo is usable in a protocol when its file name is known and does not contain
'CCD' (case-sensitive), the marker of raw camera-sensor files. Keys are
'<image id>.jpg'; a link repeated in the bridge table yields the key twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VISUAL, THERMAL = "VISUAL", "THERMAL"


def usable_photos(links: DataFrame, image: DataFrame) -> DataFrame:
    """(inspection_step_id, image_id, image_type, image_key) per link to a usable photo."""
    img = image.filter(
        F.col("original_file_name").isNotNull() & ~F.col("original_file_name").contains("CCD")
    ).select(F.col("id").alias("image_id"), "image_type")
    return links.select("inspection_step_id", "image_id").join(img, "image_id").withColumn(
        "image_key", F.concat(F.col("image_id").cast("string"), F.lit(".jpg"))
    )


def grouped_images(links: DataFrame, image: DataFrame) -> DataFrame:
    """One row per (step, image type as stored) with its sorted photo keys."""
    return usable_photos(links, image).groupBy("inspection_step_id", "image_type").agg(
        F.sort_array(F.collect_list("image_key")).alias("image_ids")
    )


def _nonempty(arr):
    return F.when(F.size(arr) > 0, arr)


def step_photo_arrays(links: DataFrame, image: DataFrame, steps: DataFrame | None = None) -> DataFrame:
    """One row per step with `visual_image_ids` and `thermal_image_ids` (NULL when none).

    Only photos of type exactly VISUAL or THERMAL are listed. When `steps` (a frame
    with `step_id`) is given, links are first reduced to those steps, so a protocol
    never aggregates the photos of the whole history.
    """
    if steps is not None:
        wanted = steps.select(F.col("step_id").alias("inspection_step_id"))
        links = links.join(wanted, "inspection_step_id", "left_semi")
    photos = usable_photos(links, image.filter(F.col("image_type").isin(VISUAL, THERMAL)))
    key = F.col("image_key")
    kind = F.col("image_type")
    return photos.groupBy(F.col("inspection_step_id").alias("step_id")).agg(
        _nonempty(F.sort_array(F.collect_list(F.when(kind == VISUAL, key)))).alias("visual_image_ids"),
        _nonempty(F.sort_array(F.collect_list(F.when(kind == THERMAL, key)))).alias("thermal_image_ids"),
    )


# DuckDB reference for grouped_images.
GROUPED_IMAGES_SQL = """
SELECT l.inspection_step_id, im.image_type, list_sort(list(CAST(l.image_id AS VARCHAR) || '.jpg')) AS image_ids
FROM inspection_image_link l JOIN image im ON l.image_id = im.id
WHERE im.original_file_name NOT LIKE '%CCD%'
GROUP BY 1, 2
"""
