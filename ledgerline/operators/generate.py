"""Repeatable synthetic passengers, generated as a Spark job.

Rows come from ``spark.range``; every field is drawn from a keyed hash of the
seed, the field name and the row number, so a rerun or a retried task yields
the same rows. Passport numbers are a one-to-one affine map of the row number
onto the nine-digit space, so they never repeat.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerline.functions.keyed_random import int_draw

# Made-up name and place lists for generated people.
FIRST_NAMES = ["Ada", "Bram", "Cleo", "Dario", "Elin", "Farid", "Greta", "Hugo", "Ines", "Jonas", "Kira", "Lior",
               "Mira", "Nils", "Oona", "Pavel", "Quinn", "Rosa", "Soren", "Talia"]
LAST_NAMES = ["Albright", "Brennan", "Castell", "Dunmore", "Ekholm", "Fairley", "Galloway", "Hartwell", "Ivers",
              "Jessup", "Kowal", "Lindqvist", "Marlow", "Northcott", "Okafor", "Pell", "Quarry", "Rowan", "Sallis", "Thorne"]
COUNTRIES = ["Avaloria", "Brenmark", "Caldera", "Dunvale", "Estoria", "Farrowland", "Glenhaven", "Hollis",
             "Islavia", "Juniper Isles", "Korvania", "Lunaris"]
CITIES = ["Ashford", "Briar Point", "Coldwater", "Dunmore", "Elmstead", "Fernhill", "Granton", "Harbor View",
          "Ironbridge", "Juneau Falls", "Kingsmere", "Larchmont"]
STREETS = ["Oak", "Maple", "Cedar", "Birch", "Willow", "Harbor", "Mill", "Station", "Orchard", "Bridge"]
STREET_KINDS = ["Street", "Avenue", "Road", "Lane", "Way", "Court"]
STATES = ["MA", "NY", "CA", "TX", "WA", "IL", "FL", "OR", "CO", "GA"]
MAIL_DOMAINS = ["example.com", "example.org", "example.net"]

PASSPORT_SPACE = 10 ** 9


def _pick(words: list[str], seed: int, field: str, row: Column) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), int_draw(seed, field, 1, len(words), row).cast("int"))


def synthetic_people(spark: SparkSession, n: int, seed: int = 7, as_of: str = "2026-01-01") -> DataFrame:
    """``n`` passengers with the eleven passenger columns; passports expire 1 to 10 years after ``as_of``.

    Passport numbers have nine digits and never repeat, so more than 10^9
    passengers are refused.
    """
    if n > PASSPORT_SPACE:
        raise ValueError(f"passport numbers for at most {PASSPORT_SPACE} passengers")
    a = (int(seed) * 7919 + 104729) % PASSPORT_SPACE
    while gcd(a, PASSPORT_SPACE) != 1:
        a += 1
    b = (int(seed) * 31337) % PASSPORT_SPACE
    rows = spark.range(int(n)).withColumnRenamed("id", "_i")
    i = F.col("_i")
    first = _pick(FIRST_NAMES, seed, "first_name", i)
    last = _pick(LAST_NAMES, seed, "last_name", i)
    city = _pick(CITIES, seed, "city", i)
    state = _pick(STATES, seed, "state", i)
    zip_code = F.lpad(int_draw(seed, "zip", 0, 99999, i).cast("string"), 5, "0")
    street = F.concat_ws(" ", int_draw(seed, "house", 1, 9999, i).cast("string"), _pick(STREETS, seed, "street", i),
                         _pick(STREET_KINDS, seed, "street_kind", i))
    years = int_draw(seed, "expiry_years", 1, 10, i)
    return rows.select(
        F.lpad(F.pmod(F.lit(a).cast("long") * i + F.lit(b), F.lit(PASSPORT_SPACE)).cast("string"), 9, "0").alias("passport_number"),
        _pick(COUNTRIES, seed, "country", i).alias("passport_country"),
        first.alias("first_name"),
        last.alias("last_name"),
        F.lower(F.concat(first, F.lit("."), last, i.cast("string"), F.lit("@"), _pick(MAIL_DOMAINS, seed, "mail", i))).alias("email"),
        F.concat(F.lit("+1-"), F.lpad(int_draw(seed, "phone", 0, 9999999999, i).cast("string"), 10, "0")).alias("phone"),
        # The generated address is one line: street, then city, state and zip.
        F.concat(street, F.lit(", "), city, F.lit(", "), state, F.lit(" "), zip_code).alias("address"),
        city.alias("city"),
        state.alias("state"),
        zip_code.alias("zip"),
        F.date_add(F.lit(as_of).cast("date"), (years * 365).cast("int")).alias("passport_expire_date"),
    )
