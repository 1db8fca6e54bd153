"""Declared schemas of the raw sales, inventory, workforce and elective tables.

Every reader in the library applies these schemas instead of inferring them, so
a scan never opens file footers to merge schemas and a drifted file is refused
by ``schema_drift`` rather than silently coerced.
"""

from __future__ import annotations

from pyspark.sql import types as T

_offer = T.StructType(
    [
        T.StructField("special_offer_id", T.IntegerType()),
        T.StructField("offer_description", T.StringType()),
        T.StructField("discount_pct", T.DecimalType(10, 4)),
    ]
)

_vendor = T.StructType(
    [
        T.StructField("vendor_id", T.LongType()),
        T.StructField("vendor_name", T.StringType()),
        T.StructField("standard_price", T.DecimalType(19, 4)),
        T.StructField("average_lead_time", T.IntegerType()),
    ]
)

_phone = T.StructType(
    [
        T.StructField("phone_number", T.StringType()),
        T.StructField("phone_type", T.StringType()),
    ]
)

_department = T.StructType(
    [
        T.StructField("department_id", T.IntegerType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("shift_name", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)

_preference = T.StructType(
    [
        T.StructField("preference", T.IntegerType()),
        T.StructField("subject_id", T.StringType()),
    ]
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


MONEY = T.DecimalType(19, 4)
TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "product_catalog": _schema(
        ("product_id", T.LongType()),
        ("product_name", T.StringType()),
        ("product_number", T.StringType()),
        ("color", T.StringType()),
        ("standard_cost", MONEY),
        ("list_price", MONEY),
        ("safety_stock_level", T.IntegerType()),
        ("reorder_point", T.IntegerType()),
        ("subcategory_id", T.IntegerType()),
        ("subcategory_name", T.StringType()),
        ("category_name", T.StringType()),
        ("sell_start_date", T.DateType()),
        ("sell_end_date", T.DateType()),
        ("discontinued_date", T.DateType()),
        ("offers", T.ArrayType(_offer)),
        ("vendors", T.ArrayType(_vendor)),
        ("modified_date", TS),
    ),
    "product_inventory": _schema(
        ("product_id", T.LongType()),
        ("location_id", T.IntegerType()),
        ("shelf", T.StringType()),
        ("bin", T.IntegerType()),
        ("quantity", T.IntegerType()),
        ("modified_date", TS),
    ),
    "person": _schema(
        ("business_entity_id", T.LongType()),
        ("person_type", T.StringType()),
        ("title", T.StringType()),
        ("first_name", T.StringType()),
        ("middle_name", T.StringType()),
        ("last_name", T.StringType()),
        ("suffix", T.StringType()),
        ("email_promotion", T.IntegerType()),
        ("email_address", T.StringType()),
        ("phones", T.ArrayType(_phone)),
        ("additional_contact_info", T.StringType()),
        ("modified_date", TS),
    ),
    "address": _schema(
        ("address_id", T.LongType()),
        ("business_entity_id", T.LongType()),
        ("address_type", T.StringType()),
        ("address_line1", T.StringType()),
        ("address_line2", T.StringType()),
        ("city", T.StringType()),
        ("postal_code", T.StringType()),
        ("state_province_code", T.StringType()),
        ("state_province_name", T.StringType()),
        ("country_region_code", T.StringType()),
        ("country_region_name", T.StringType()),
        ("latitude", T.DecimalType(10, 4)),
        ("longitude", T.DecimalType(10, 4)),
        ("modified_date", TS),
    ),
    "customer_account": _schema(
        ("customer_id", T.LongType()),
        ("person_id", T.LongType()),
        ("store_id", T.LongType()),
        ("store_name", T.StringType()),
        ("territory_id", T.IntegerType()),
        ("account_number", T.StringType()),
        ("customer_code", T.StringType()),
        ("modified_date", TS),
    ),
    "employee": _schema(
        ("business_entity_id", T.LongType()),
        ("national_id_number", T.StringType()),
        ("login_id", T.StringType()),
        ("job_title", T.StringType()),
        ("manager_id", T.LongType()),
        ("birth_date", T.DateType()),
        ("hire_date", T.DateType()),
        ("gender", T.StringType()),
        ("salaried_flag", T.BooleanType()),
        ("pay_rate", T.DecimalType(10, 2)),
        ("current_flag", T.BooleanType()),
        ("department_history", T.ArrayType(_department)),
        ("modified_date", TS),
    ),
    "sales_order_header": _schema(
        ("sales_order_id", T.LongType()),
        ("revision_number", T.IntegerType()),
        ("order_date", TS),
        ("due_date", TS),
        ("ship_date", TS),
        ("status", T.IntegerType()),
        ("online_order_flag", T.BooleanType()),
        ("purchase_order_number", T.StringType()),
        ("account_number", T.StringType()),
        ("customer_id", T.LongType()),
        ("sales_person_id", T.LongType()),
        ("territory_id", T.IntegerType()),
        ("bill_to_address_id", T.LongType()),
        ("ship_to_address_id", T.LongType()),
        ("ship_method", T.StringType()),
        ("sub_total", MONEY),
        ("tax_amt", MONEY),
        ("freight", MONEY),
        ("total_due", MONEY),
        ("comment", T.StringType()),
        ("modified_date", TS),
    ),
    "sales_order_detail": _schema(
        ("sales_order_id", T.LongType()),
        ("sales_order_detail_id", T.LongType()),
        ("carrier_tracking_number", T.StringType()),
        ("order_qty", T.IntegerType()),
        ("product_id", T.LongType()),
        ("special_offer_id", T.IntegerType()),
        ("unit_price", MONEY),
        ("unit_price_discount", T.DecimalType(5, 4)),
        ("line_total", T.DecimalType(38, 6)),
        ("modified_date", TS),
    ),
    "elective_subject": _schema(
        ("subject_id", T.StringType()),
        ("subject_name", T.StringType()),
        ("max_seats", T.IntegerType()),
        ("remaining_seats", T.IntegerType()),
    ),
    "student_application": _schema(
        ("student_id", T.LongType()),
        ("student_name", T.StringType()),
        ("gpa", T.DecimalType(3, 2)),
        ("branch", T.StringType()),
        ("section", T.StringType()),
        ("preferences", T.ArrayType(_preference)),
    ),
    "subject_change_request": _schema(
        ("request_id", T.LongType()),
        ("student_id", T.LongType()),
        ("subject_id", T.StringType()),
        ("request_ts", TS),
    ),
    "customer_address_change": _schema(
        ("change_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("customer_name", T.StringType()),
        ("address", T.StringType()),
        ("changed_at", TS),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType(
            [T.StructField(f.name, _strip_nullability(f.dataType)) for f in dtype.fields]
        )
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType))
    if isinstance(dtype, T.MapType):
        return T.MapType(
            _strip_nullability(dtype.keyType), _strip_nullability(dtype.valueType)
        )
    return dtype


def schema_drift(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Differences between a file's schema and the declared one, ignoring nullability."""
    problems: list[str] = []
    got = {f.name: _strip_nullability(f.dataType) for f in actual.fields}
    want = {f.name: _strip_nullability(f.dataType) for f in declared.fields}
    for name, dtype in want.items():
        if name not in got:
            problems.append(f"missing column {name}")
        elif got[name] != dtype:
            problems.append(
                f"column {name} is {got[name].simpleString()}, declared {dtype.simpleString()}"
            )
    for name in got:
        if name not in want:
            problems.append(f"undeclared column {name}")
    return problems
