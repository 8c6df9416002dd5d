"""Code lists of the market documents."""

# Production-type (psrType) codes and their names, as published for the
# European transparency platform.
PRODUCTION_TYPE_NAMES = {
    "B01": "Biomass",
    "B02": "Fossil Brown coal/Lignite",
    "B03": "Fossil Coal-derived gas",
    "B04": "Fossil Gas",
    "B05": "Fossil Hard coal",
    "B06": "Fossil Oil",
    "B07": "Fossil Oil shale",
    "B08": "Fossil Peat",
    "B09": "Geothermal",
    "B10": "Hydro Pumped Storage",
    "B11": "Hydro Run-of-river and poundage",
    "B12": "Hydro Water Reservoir",
    "B13": "Marine",
    "B14": "Nuclear",
    "B15": "Other renewable",
    "B16": "Solar",
    "B17": "Waste",
    "B18": "Wind Offshore",
    "B19": "Wind Onshore",
    "B20": "Other",
}

# Production types counted as renewable. Biomass and pumped storage count;
# waste and nuclear do not.
RENEWABLE_CODES = ("B01", "B09", "B10", "B11", "B12", "B13", "B15", "B16", "B18", "B19")

# Period resolutions and their step in minutes. Any other resolution drops
# its period.
RESOLUTION_MINUTES = {"PT15M": 15, "PT30M": 30, "PT60M": 60, "P1D": 1440}

# Display names of the bidding zones known to the dashboard; any other code
# is shown as itself.
COUNTRY_NAMES = {"NL": "Netherlands", "BE": "Belgium", "CH": "Switzerland"}

FEEDS = ("prices", "generation")
