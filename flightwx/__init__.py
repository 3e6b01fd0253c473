"""Flight-weather availability on Spark.

Decodes archives of coded aviation observations (METAR) and forecasts (TAF)
into typed tables, aligns them in time, tags day and night, classifies every
helicopter operating sector against visual and instrument flight rules and
reports how often each sector could be flown, by month, hour and scenario.

Every step is a DataFrame-to-DataFrame transformation over all stations and
sectors at once; see ``flightwx.plans.stages.WeatherStages`` for the wiring
and ``flightwx.plans.jobs`` for the named jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
