"""Standard parameters of the survey and weather jobs."""

# Measurement methods kept for the pest panels.
PANEL_METHODS = ("% leaves 1-3", "mm", "count per straw")

# Pests of the general observation panel.
OBSERVATION_PESTS = ("brown rust", "yellow rust", "scald", "powdery mildew", "leaf spot fungi")

# Winter-wheat pests of the weather-enriched model panel.
WHEAT_PESTS = ("brown rust", "yellow rust", "septoria leaf blotch", "powdery mildew", "tan spot")

# Pests of the modelling dataset of each crop.
APHIDS = ("bird cherry aphid", "grain aphid", "rose grain aphid")
CROP_PESTS = {
    "winter wheat": ("brown rust", "yellow rust", "septoria leaf blotch", "powdery mildew", "tan spot",
                     "leaf spot fungi", "rainfall", *APHIDS),
    "spring barley": ("scald", "net blotch", "powdery mildew", "barley rust", *APHIDS),
    "triticale": ("brown rust", "yellow rust", "scald", "powdery mildew", "leaf spot fungi"),
}

# Weather parameters: 2 air temperature, 5 precipitation, 10 sunshine,
# 39 dew point, 6 relative humidity, 24 long-wave irradiance.
WEATHER_PARAMS = (2, 5, 10, 39, 6, 24)

# (parameter, daily aggregate) pairs of the trailing-week weather features.
WEATHER_PAIRS = ((2, "min"), (2, "max"), (2, "mean"), (5, "sum"), (5, "max"), (10, "sum"),
                 (39, "mean"), (39, "max"), (6, "mean"), (24, "mean"))

# Panel weather column per (parameter, aggregate).
PANEL_WEATHER_COLUMNS = {
    (2, "min"): "temp_min", (2, "max"): "temp_max", (5, "sum"): "rain_sum",
    (5, "max"): "rain_max", (10, "sum"): "sun_sum", (39, "mean"): "dew_mean",
    (39, "max"): "dew_max", (6, "mean"): "humidity_mean", (24, "mean"): "irradiance_mean",
}

PERIOD_START = "2016-01-01"
PERIOD_END = "2024-01-01"
NEAREST_K = 3
COUNTRY_BOX = (55.0, 70.0, 10.0, 25.0)
SPLIT_SEED = 42
