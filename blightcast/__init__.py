"""blightcast: Spark-native operators for geolocated crop-disease panel data.

The library turns landed field surveys and weather-station readings into a
field-by-visit panel, enriches it with weather from the nearest stations,
builds lag and season-to-date features, and trains, evaluates, explains and
clusters forecasting models.  Every operator is a ``DataFrame -> DataFrame``
function with column names as parameters, so Catalyst sees one lazy plan.
"""

__version__ = "0.1.0"
