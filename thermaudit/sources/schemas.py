"""Declared schemas of the inspection tables.

Every table is read with these types so that a file written with a different
physical type (int for bigint, float for a decimal, zoned timestamps) is cast to
the shape the jobs expect instead of changing their arithmetic.
"""

from pyspark.sql import types as T

_DEC_TEMP = T.DecimalType(7, 2)
_DEC_CURRENT = T.DecimalType(9, 2)


def _fields(*pairs):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


PLANT = _fields(("id", T.LongType()), ("name", T.StringType()), ("is_deleted", T.BooleanType()))

DEFECT_TYPE = _fields(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("short_name", T.StringType()),
    ("t_max", _DEC_TEMP),
    ("t_excess", _DEC_TEMP),
)

STICKER_TYPE = _fields(("id", T.LongType()), ("name", T.StringType()))

INSPECTOR = _fields(("id", T.LongType()), ("full_name", T.StringType()))

REPORT_REQUEST = _fields(
    ("report_id", T.StringType()),
    ("plant_name", T.StringType()),
    ("period_start", T.DateType()),
    ("period_end", T.DateType()),
    ("protocol_number", T.StringType()),
    ("include_developing", T.BooleanType()),
    ("debug", T.BooleanType()),
    ("thermal_device_type", T.StringType()),
    ("thermal_device_serial", T.StringType()),
    ("thermal_device_certificate", T.StringType()),
    ("thermal_device_certificate_valid_until", T.DateType()),
)

EQUIPMENT = _fields(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("plant_name", T.StringType()),
    ("facility_name", T.StringType()),
    ("equipment_path", T.StringType()),
    ("equipment_type_name", T.StringType()),
    ("is_container", T.BooleanType()),
    ("total_point_count", T.LongType()),
    ("total_sticker_count", T.LongType()),
)

EQUIPMENT_DEFECT = _fields(
    ("id", T.LongType()), ("equipment_id", T.LongType()), ("registered_at", T.TimestampNTZType())
)

INSPECTION = _fields(
    ("id", T.LongType()),
    ("equipment_id", T.LongType()),
    ("inspector_id", T.LongType()),
    ("started_at", T.TimestampNTZType()),
    ("synced_at", T.TimestampNTZType()),
)

INSPECTION_STEP = _fields(
    ("id", T.LongType()),
    ("inspection_id", T.LongType()),
    ("defect_id", T.LongType()),
    ("defect_type_id", T.LongType()),
    ("sticker_type_id", T.LongType()),
    ("unit_name", T.StringType()),
    ("is_sticker_present", T.BooleanType()),
    ("t_sticker", T.StringType()),
    ("is_test_ready", T.BooleanType()),
    ("is_attention_required", T.BooleanType()),
    ("t_environment", _DEC_TEMP),
    ("t_similar_unit", _DEC_TEMP),
    ("t_observed", _DEC_TEMP),
    ("measured_current", _DEC_CURRENT),
    ("nominal_current", _DEC_CURRENT),
    ("updated_at", T.TimestampNTZType()),
)

IMAGE = _fields(("id", T.LongType()), ("image_type", T.StringType()), ("original_file_name", T.StringType()))

INSPECTION_IMAGE_LINK = _fields(("inspection_step_id", T.LongType()), ("image_id", T.LongType()))

# Table name -> declared schema, for every table the jobs read.
TABLE_SCHEMAS = {
    "plant": PLANT,
    "defect_type": DEFECT_TYPE,
    "sticker_type": STICKER_TYPE,
    "inspector": INSPECTOR,
    "report_request": REPORT_REQUEST,
    "equipment_detailed_view": EQUIPMENT,
    "equipment_defect": EQUIPMENT_DEFECT,
    "inspection": INSPECTION,
    "inspection_step": INSPECTION_STEP,
    "image": IMAGE,
    "inspection_image_link": INSPECTION_IMAGE_LINK,
}

# Lookup tables whose size does not grow with the fleet; joins may broadcast them
# after their row count has been checked.
LOOKUP_TABLES = ("plant", "defect_type", "sticker_type", "inspector", "report_request")
