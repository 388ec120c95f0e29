"""Thermal inspection analytics for electrical contacts, built on Spark DataFrames.

Field crews measure contacts of electrical equipment with thermal cameras and
temperature-indicator stickers. This package turns those measurements into graded
defect registers, coverage summaries and protocol tables, and into fleet-wide
analytics, all as Spark jobs that scale with the data.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
