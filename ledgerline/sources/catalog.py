"""Declared shape of the stored tables.

Each table has a Spark schema, a primary key, the columns that must be filled,
and the declared length of its text columns. The files carry plain strings, so
length rules are checked by jobs rather than by the storage layer.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
NTZ = T.TimestampNTZType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


@dataclass(frozen=True)
class TableSpec:
    name: str
    domain: str
    schema: T.StructType
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.optional]


PERIOD = T.StructType([T.StructField("lo", NTZ, True), T.StructField("hi", NTZ, True)])

_SPECS = [
    TableSpec(
        "airports", "airline",
        _schema(("airport_code", S), ("airport_name", S), ("city", S), ("country", S),
                ("continent", S), ("airport_timezone", S)),
        key=("airport_code",),
        lengths={"airport_code": 3, "airport_name": 100, "city": 60, "country": 60,
                 "continent": 20, "airport_timezone": 60},
    ),
    TableSpec(
        "aircrafts", "airline",
        _schema(("registration_number", S), ("plane_type", S), ("total_first_class_seats", T.ShortType()),
                ("total_business_seats", T.ShortType()), ("operating_cost_per_hour", T.IntegerType()),
                ("first_rows_from", T.ShortType()), ("first_rows_to", T.ShortType()),
                ("first_letters", T.ArrayType(S)), ("business_rows_from", T.ShortType()),
                ("business_rows_to", T.ShortType()), ("business_letters", T.ArrayType(S))),
        key=("registration_number",),
        optional=("first_rows_from", "first_rows_to", "first_letters"),
        lengths={"registration_number": 10, "plane_type": 50},
    ),
    TableSpec(
        "routes", "airline",
        _schema(("flight_number", S), ("aircraft_registration", S), ("origin_airport", S),
                ("destination_airport", S), ("first_departure", TS), ("schedule_end", TS),
                ("step_days", T.IntegerType()), ("max_flights", T.IntegerType()),
                ("duration_minutes", T.IntegerType()), ("first_class_fare", T.DecimalType(10, 2)),
                ("business_class_fare", T.DecimalType(10, 2)), ("return_flight_number", S),
                ("return_offset_minutes", T.IntegerType()), ("return_duration_minutes", T.IntegerType())),
        key=("flight_number",),
        optional=("max_flights", "return_flight_number", "return_offset_minutes", "return_duration_minutes"),
    ),
    TableSpec(
        "flightschedule", "airline",
        _schema(("flight_number", S), ("aircraft_registration", S), ("origin_airport", S),
                ("destination_airport", S), ("departure_time", TS), ("arrival_time", TS),
                ("first_class_fare", T.DecimalType(10, 2)), ("business_class_fare", T.DecimalType(10, 2))),
        key=("flight_number", "departure_time"),
        lengths={"flight_number": 10, "aircraft_registration": 10, "origin_airport": 3,
                 "destination_airport": 3},
    ),
    TableSpec(
        "passengers", "airline",
        _schema(("passport_number", S), ("passport_country", S), ("first_name", S), ("last_name", S),
                ("email", S), ("phone", S), ("address", S), ("city", S), ("state", S), ("zip", S),
                ("passport_expire_date", T.DateType())),
        key=("passport_number", "passport_country"),
        optional=("email", "phone", "address", "city", "state", "zip"),
        lengths={"passport_number": 20, "passport_country": 80, "first_name": 80, "last_name": 80,
                 "email": 100, "phone": 30, "address": 255, "city": 80, "state": 2, "zip": 10},
    ),
    TableSpec(
        "reservations", "airline",
        _schema(("booking_reference", S), ("flight_number", S), ("departure_time", TS), ("booking_date", NTZ)),
        key=("booking_reference",),
        optional=("flight_number", "departure_time"),
        lengths={"booking_reference": 10, "flight_number": 10},
    ),
    TableSpec(
        "reservation_passengers", "airline",
        _schema(("booking_reference", S), ("passport_number", S), ("passport_country", S),
                ("seat_number", S), ("service_class", S)),
        key=("booking_reference", "passport_number", "passport_country"),
        lengths={"booking_reference": 10, "passport_number": 20, "passport_country": 50,
                 "seat_number": 4, "service_class": 10},
    ),
    TableSpec(
        "dentists", "dental",
        _schema(("first_name", S), ("last_name", S), ("experience", T.ShortType()), ("dentist_license", S),
                ("phone_number", S), ("hire_date", T.DateType())),
        key=("dentist_license",),
        optional=("experience",),
        lengths={"first_name": 50, "last_name": 50, "dentist_license": 15, "phone_number": 15},
    ),
    TableSpec(
        "treatments", "dental",
        _schema(("treatment_name", S), ("treatment_cost", T.DecimalType(7, 2)), ("cost_updated", T.DateType()),
                ("treatment_duration_min", T.ShortType())),
        key=("treatment_name",),
        lengths={"treatment_name": 50},
    ),
    TableSpec(
        "dentist_specialties", "dental",
        _schema(("dentist_license", S), ("treatment_name", S)),
        key=("dentist_license", "treatment_name"),
        lengths={"dentist_license": 15, "treatment_name": 50},
    ),
    TableSpec(
        "appointments", "dental",
        _schema(("appointment_id", T.LongType()), ("patient_phone", S), ("dentist_license", S),
                ("treatment_name", S), ("appointment_period", PERIOD), ("reminder_sent", T.BooleanType()),
                ("checked_in", T.BooleanType())),
        key=("appointment_id",),
        lengths={"patient_phone": 15, "dentist_license": 15, "treatment_name": 50},
    ),
    TableSpec(
        "appointment_treatments", "dental",
        _schema(("appointment_id", T.LongType()), ("treatment_name", S), ("dentist_license", S),
                ("number_treatments", T.ShortType()), ("appointment_cost", T.DecimalType(9, 2))),
        key=("appointment_id", "treatment_name", "dentist_license"),
        lengths={"treatment_name": 50, "dentist_license": 15},
    ),
    TableSpec(
        "patients", "accounts",
        _schema(("first_name", S), ("last_name", S), ("date_of_birth", T.DateType()), ("email", S),
                ("phone_number", S), ("address", S)),
        key=("phone_number",),
        optional=("email",),
        lengths={"phone_number": 15, "email": 50},
    ),
    TableSpec(
        "patient_payments", "accounts",
        _schema(("patient_phone", S), ("payment_date", T.DateType()), ("payment_amount", T.DecimalType(9, 2)),
                ("payment_method", S)),
        key=("patient_phone", "payment_date"),
        lengths={"patient_phone": 15, "payment_method": 20},
    ),
]

TABLES: dict[str, TableSpec] = {s.name: s for s in _SPECS}
AIRLINE_TABLES = [s.name for s in _SPECS if s.domain == "airline"]
DENTAL_TABLES = [s.name for s in _SPECS if s.domain == "dental"]

# Tables whose stored rows with equal keys are exact copies of one another.
KEY_COPIES = ("aircrafts", "routes", "passengers", "reservations", "dentists")

# Declared money columns: (table, column) -> (precision, scale) the value must fit.
DECIMAL_LIMITS = {
    ("treatments", "treatment_cost"): (7, 2),
    ("appointment_treatments", "appointment_cost"): (7, 2),
}

# The two cabin classes a ticket or seat may carry.
SERVICE_CLASSES = ("First", "Business")

# Seat map derived from the aircraft layouts; it is not stored in the input.
SEAT_CONFIGURATIONS = TableSpec(
    "seat_configurations", "airline",
    _schema(("aircraft_registration", S), ("seat_number", S), ("service_class", S)),
    key=("aircraft_registration", "seat_number"),
    lengths={"aircraft_registration": 10, "seat_number": 4, "service_class": 10},
)
