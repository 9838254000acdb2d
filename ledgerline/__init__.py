"""Ledgerline: scheduling and booking analytics on Spark.

Airline schedules, seat maps, bookings and tickets, and dental appointments
and billing, checked, changed, expanded and reported on as Spark DataFrame
jobs. Every job reads whole tables and returns a DataFrame; jobs that store
results take an explicit target path.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
