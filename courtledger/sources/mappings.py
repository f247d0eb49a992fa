"""Mappings from target columns to CSV headers for roster and player profile files."""

from courtledger.sources.csv_files import CsvColumn, CsvMapping

ROSTER: CsvMapping = {
    "id": CsvColumn("id", "bigint", required=True),
    "full_name": CsvColumn("full_name"),
    "first_name": CsvColumn("first_name"),
    "last_name": CsvColumn("last_name"),
    "is_active": CsvColumn("is_active", "boolean", strict=True),
}

PROFILE: CsvMapping = {
    "player_id": CsvColumn("person_id", "bigint", required=True),
    "first_name": CsvColumn("first_name"),
    "last_name": CsvColumn("last_name"),
    "display_last_comma_first": CsvColumn("display_last_comma_first"),
    "birthdate": CsvColumn("birthdate", "date"),
    "school": CsvColumn("school"),
    "country": CsvColumn("country"),
    "height": CsvColumn("height"),
    "weight": CsvColumn("weight", "int"),
    "seasons_experience": CsvColumn("season_exp", "int"),
    "jersey": CsvColumn("jersey"),
    "player_position": CsvColumn("position"),
    "roster_status": CsvColumn("rosterstatus"),
    "team_abbreviation": CsvColumn("team_abbreviation"),
    "team_city": CsvColumn("team_city"),
    "from_year": CsvColumn("from_year", "int"),
    "to_year": CsvColumn("to_year", "int"),
    "draft_year": CsvColumn("draft_year", "int"),
}
