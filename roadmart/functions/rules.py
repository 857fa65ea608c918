"""Fixed vocabularies of the traffic warehouse.

These values decide results, so they are stated here once, as plain data.
"""

from __future__ import annotations

# Street suffix abbreviations expanded on the last word of a cleaned street
# name (19 rules).
STREET_SUFFIXES = {
    "AVE": "AVENUE",
    "A": "AVENUE",
    "RD": "ROAD",
    "BLVD": "BOULEVARD",
    "PL": "PLACE",
    "DR": "DRIVE",
    "LN": "LANE",
    "PKWY": "PARKWAY",
    "CT": "COURT",
    "HWY": "HIGHWAY",
    "CIR": "CIRCLE",
    "SQ": "SQUARE",
    "ST": "STREET",
    "STR": "STREET",
    "BLV": "BOULEVARD",
    "RDWY": "ROADWAY",
    "TERR": "TERRACE",
    "TER": "TERRACE",
    "PARKWY": "PARKWAY",
}

# Leading single-letter compass directions of a cleaned street name.
STREET_DIRECTIONS = {"N": "NORTH", "S": "SOUTH", "E": "EAST", "W": "WEST"}

# Spelling corrections for the last word of cleaned crash street names
# (62 keys).
STREET_SPELLING = {
    "AAVENUE": "AVENUE", "AUTHORIT": "AUTHORITY", "AV": "AVENUE", "AVANUE": "AVENUE",
    "AVEN": "AVENUE", "AVEN4E": "AVENUE", "AVENE": "AVENUE", "AVENU": "AVENUE",
    "AVENUUE": "AVENUE", "AVEUNE": "AVENUE", "AVNEUE": "AVENUE", "AVNUE": "AVENUE",
    "AVUENUE": "AVENUE", "BBLVD": "BOULEVARD", "BBROADWAY": "BROADWAY", "BEAC": "BEACH",
    "BEACH": "BEACH", "BL": "BLVD", "BLBD": "BOULEVARD", "BLOUVARD": "BOULEVARD",
    "BLVDS": "BOULEVARD", "BLVS": "BOULEVARD", "BOILEVARD": "BOULEVARD",
    "BOLUEVARD": "BOULEVARD", "BOU": "BOULEVARD", "BOULEVARD": "BOULEVARD",
    "BOULVARD": "BOULEVARD", "BOULVEARD": "BOULEVARD", "BOUVELARD": "BOULEVARD",
    "CONC": "CONCOURSE", "CONCOURS": "CONCOURSE", "CR": "CREEK", "CRES": "CRESCENT",
    "E": "EAST", "EB": "EASTBOUND", "ENTRAN": "ENTRANCE", "EXP": "EXPRESSWAY",
    "EXPRE": "EXPRESSWAY", "EXPRESS": "EXPRESSWAY", "EXPY": "EXPRESSWAY",
    "EXPRESSAY": "EXPRESSWAY", "EXPRESSWAAY": "EXPRESSWAY", "EXPRESWAY": "EXPRESSWAY",
    "EXPWAY": "EXPRESSWAY", "EXPWY": "EXPRESSWAY", "EXRESSWAY": "EXPRESSWAY",
    "SREET": "STREET", "STEEET": "STREET", "STEET": "STREET", "STRE": "STREET",
    "STREE": "STREET", "STREEET": "STREET", "STREET": "STREET", "STREETQ": "STREET",
    "STREETT": "STREET", "STREEY": "STREET", "STRET": "STREET", "STRRET": "STREET",
    "WB": "WESTBOUND", "WEBSTER": "WESTBOUND", "WEST": "WESTBOUND", "WESTBO": "WESTBOUND",
}

# Request workflow statuses and the outcome category each belongs to
# (20 statuses in four categories).
STATUS_CATEGORIES = {
    "Approved_and_Installed": (
        "Signs Installed",
        "Study Completed, Closed",
        "Installation Cancel, Closed",
    ),
    "Approved_Waiting_Installation": (
        "Sent approved queue for prioritization",
        "BC prioritized installation queue",
        "Accept planning proposal of Feasible",
    ),
    "Request_In_Review": (
        "Planning proposal - Feasible",
        "Planning proposal - Not Feasible",
        "Study Assigned to Inspector",
        "Study created",
        "Study request passed to planning",
        "Project on-hold",
        "2nd Inspection requested",
    ),
    "Denied": (
        "Planning denied Pre-inspection, Closed",
        "Reject planning proposal of Feasible, Closed",
        "Reject planning proposal of Not Feasible - 2nd inspection requested, Closed",
        "Denied pre-inspection - Closed",
        "Legacy: Reducer denied, Requestor reply letter sent - Closed",
        "MOSAICS closed",
        "Accept planning proposal of Not Feasible, Closed",
    ),
}
OTHER_CATEGORY = "Other"
IN_REVIEW_CATEGORY = "Request_In_Review"
DENIED_CATEGORY = "Denied"
APPROVED_PREFIX = "Approved"

# Contributing-factor values that mean "no information", and their label.
FACTOR_PLACEHOLDERS = ("0", "1", "80", "UNSPECIFIED")
NO_FACTOR_LABEL = "NO CONTRIBUTING FACTOR DETAILS"
# Labels left out when naming the leading real factor of a month.
FACTOR_REPORT_EXCLUDED = (NO_FACTOR_LABEL, "UNSPECIFIED")

# Vehicle recode labels: an empty slot, and a mapped type without a target.
EMPTY_VEHICLE_LABEL = "UNKNOWN"
UNMAPPED_TARGET_LABEL = "No_Vehicle"

# The five boroughs of the borough dimension.
BOROUGHS = ("BRONX", "BROOKLYN", "MANHATTAN", "QUEENS", "STATEN ISLAND")

# Crash-level bin edges (crashes per borough-year): Low below the first,
# Medium-Low up to the second, Medium-High up to the third, High above.
CRASH_LEVEL_EDGES = (384, 919, 2384)
CRASH_LEVELS = ("Low", "Medium-Low", "Medium-High", "High")

# Open end of a type 2 history version.
OPEN_END_DATE = "9999-12-31"
