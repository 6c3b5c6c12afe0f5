"""Generate small input tables covering the edge cases their schemas allow.

All data is synthetic, including the malformed JSON.
"""

import json
import random
from datetime import timedelta
from itertools import cycle, product

from playlake.functions.football import STANDARD_TYPES
from playlake.schemas import SOURCE_COLUMNS, SOURCE_FIELDS
from tests.helpers import make_raw_file, utc, write_tables

TRACKED_TEAMS = [
    "Old Mill A&M",
    " Leading Space",
    "St. Ó'Neil [100%] +1: {x}*",
    "Up/Down",
    ".dot",
]
UNTRACKED_TEAMS = ["Touring Select", "Old Mill", "old mill", "Zürich 🏈", "￮ Wide"]
MISSPELT_TEAMS = [
    "OLD MILL A&M",
    "Old Mill A&M Univ.",
    "Old Mill  Annex",
    "ZÜRICH 🏈 ",
    "Old Miller",
    "",
]
WEEKS = [(2021, 1), (2023, 2), (2024, 1), (2024, 2), (2024, 10), (2025, 1), (2025, 16)]

INT_MAX = 2**31 - 1
INT_COLUMNS = [name for name, type_ in SOURCE_COLUMNS.items() if type_ == "int"]
WRONG_TYPE_VALUES = ["7", 5.0, "n/a", "", True, {"down": 1}, [1], 12345678901, "NaN"]
WALLCLOCKS = [
    "2024-09-01T12:00:00",
    "2024-09-01T12:00:00-05:30",
    "2024-02-30T12:00:00Z",
    "TBD",
    "12:30",
]
EMPTY_FILES = ["", " \n", "[]", " [ ] "]
MALFORMED_FILES = ['[{"id": "1"', '{"id": "1"}', "[1]", "[{}, null]", "[{}] x", "null"]
PAYLOADS = ["[]", "[1, 2]", '[{"id": "1"', '{"message": "no"}', "[{}] x", "", None]


def write(folder, seed=1):
    """Write the five input tables to `folder` and return its path."""
    rng = random.Random(seed)
    base_plays = [
        row for game_id in range(1, 57) for row in _generate_game_plays(rng, game_id)
    ]
    return write_tables(
        folder,
        plays=_generate_records(
            rng, [row for row in base_plays if row["game_id"] <= 50]
        ),
        raw_files=_generate_raw_files(rng, base_plays),
        api_responses=_generate_responses(rng, base_plays),
        teams=_generate_teams(),
        season_weeks=_generate_calendar(),
    )


def _generate_teams():
    conferences = cycle([None, "East", "East", "West"])
    for team in TRACKED_TEAMS + UNTRACKED_TEAMS:
        yield {
            "team": team,
            "conference": next(conferences),
            "tracked": team in TRACKED_TEAMS,
        }


def _generate_calendar():
    for season, week in product(range(2021, 2026), range(1, 16)):
        week_bounds = {
            "starts_at": _week_start(season, week),
            "ends_at": _week_start(season, week + 1),
        }
        yield {"season": season, "week": week, **week_bounds}


def _week_start(season, week):
    return utc(season, 8, 27, 10) + timedelta(weeks=week - 1)


def _generate_game_plays(rng, game_id):
    choice = rng.choice
    season, week = choice(WEEKS)
    home, away = rng.sample(TRACKED_TEAMS + UNTRACKED_TEAMS, 2)
    event_time = _week_start(season, week) + timedelta(hours=choice([-1, 0, 50, 167]))
    for drive in range(1, 7):
        offense, defense = (home, away) if drive % 2 else (away, home)
        for play_number in range(1, rng.randint(2, 12)):
            event_time += timedelta(seconds=choice([0, 30, 30, 45, 900, 900.000001]))
            yield {
                "game_id": game_id,
                "drive_id": f"d{drive}",
                "play_id": f"{drive}-{play_number}",
                "drive_number": drive,
                "play_number": choice([play_number] * 12 + [1, 63, 64, 130]),
                "offense": offense,
                "offense_conference": choice(["East", "East", "West"]),
                "offense_score": choice([0, 3, 7]) * choice([1, drive]),
                "defense": defense,
                "defense_conference": "East",
                "defense_score": choice([0, 3, 7]) * choice([1, drive]),
                "home": home,
                "away": away,
                "period": choice([1 + drive // 2] * 40 + [5]),
                "clock": {
                    "minutes": 15 - play_number // 2,
                    "seconds": choice([0, 15, 30, 75, None]),
                },
                "offense_timeouts": 3,
                "defense_timeouts": 2,
                "yardline": rng.randint(-2, 102),
                "yards_to_goal": rng.randint(0, 100),
                "down": choice([0, 1, 1, 2, 2, 3, 3, 4, 4, 5]),
                "distance": choice([-1, 0, 1, 3, 4, 6, 7, 10, 10, 10, 11]),
                "yards_gained": choice([-8, -1, 0, 1, 2, 4, 5, 6, 7, 10, 19, 20]),
                "scoring": rng.random() < 0.2,
                "play_type": choice(
                    [*STANDARD_TYPES, "RUSH", "Rush "] + ["Rush", "Pass"] * 15
                ),
                "play_text": _generate_play_text(rng, is_pass=play_number == 3),
                "ppa": choice(
                    [0.0, -0.0, 0.0001, 0.00015, -0.00025, round(rng.gauss(0, 2), 12)]
                ),
                "wallclock": event_time,
                "season": season,
                "week": week,
            }


def _generate_play_text(rng, is_pass):
    player_name = rng.choice(
        ["Al Ash", " Al Ash ", "Bo D'Ör Jr.", " ", "true", '{"a": 1}']
    )
    rush_text = rng.choice(
        ["", " carries for 4 yards", ' carries for 1, "he" carries for\n\\ 🏈']
    )
    return player_name + (
        " throws to Cy Öz for 99999999999 yards" if is_pass else rush_text
    )


def _corrupt_record(rng, row):
    row = dict(row)
    for column in SOURCE_COLUMNS:
        if rng.random() < 0.01:
            row[column] = None
    if rng.random() < 0.02:
        row[rng.choice(INT_COLUMNS)] = rng.choice([INT_MAX, -INT_MAX - 1])
    if rng.random() < 0.03:
        team_name = rng.choice([*MISSPELT_TEAMS, row["home"]])
        row[rng.choice(["offense", "defense", "home", "away"])] = team_name
    if rng.random() < 0.02:
        row["season"], row["week"] = rng.choice(WEEKS)
    if rng.random() < 0.05:
        row["yards_gained"] = 25
    if row["wallclock"] and rng.random() < 0.03:
        clock_offsets = [
            timedelta(microseconds=1),
            timedelta(minutes=20),
            timedelta(days=-22000),
        ]
        row["wallclock"] += rng.choice(clock_offsets)
    return row


def _make_duplicate(rng, row):
    corrupted_row = _corrupt_record(rng, row)
    pulled_team = rng.choice([row["home"], row["away"]]).replace("old mill", "Old Mill")
    delay = timedelta(days=rng.choice([0, 0, 14, 15, 29]))
    landed_at = _week_start(row["season"], row["week"]) + delay
    return {**corrupted_row, "pulled_team": pulled_team, "landed_at": landed_at}


def _generate_records(rng, base_plays):
    records = [
        _make_duplicate(rng, row)
        for row in base_plays
        for _ in range(rng.choice([1, 1, 1, 2, 2, 5]))
    ]
    for record in rng.sample(records, 20):
        record["landed_at"] = utc(2025, 1, 1)
    records.append({**records[0], **dict.fromkeys(SOURCE_COLUMNS)})
    rng.shuffle(records)
    records = [
        {**record, "record_id": record_id}
        for record_id, record in enumerate(records, -5)
    ]
    return rng.sample(records, len(records)) + rng.sample(records, 200)


def _generate_plays_json(rng, base_plays, **json_kwargs):
    elements = []
    for row in rng.choices(base_plays[-400:], k=rng.choice([1, 2, 30, 60])):
        row = _corrupt_record(rng, row)
        fields = [field for field in SOURCE_FIELDS if rng.random() > 0.01]
        element = {field.member: row[field.column] for field in fields}
        if element.get("wallclock"):
            valid_timestamp = element["wallclock"].isoformat()
            element["wallclock"] = rng.choice([valid_timestamp] * 20 + WALLCLOCKS)
        if rng.random() < 0.3:
            element[rng.choice(SOURCE_FIELDS).member] = rng.choice(WRONG_TYPE_VALUES)
        if rng.random() < 0.03:
            element["clock"] = {"minutes": rng.choice(WRONG_TYPE_VALUES), "seconds": 5}
        if rng.random() < 0.1:
            element |= {"tags": ["a"], "airYards": rng.choice([4, 4.0, None])}
            element |= {"Down": 9, "unused": None}
        elements.append(element)
    return json.dumps(elements, **json_kwargs)


def _generate_raw_files(rng, base_plays):
    pulls = rng.sample(
        [(*week, team) for week in WEEKS for team in [*TRACKED_TEAMS, "Old Mill"]], 28
    )
    contents = (
        EMPTY_FILES
        + MALFORMED_FILES
        + [_generate_plays_json(rng, base_plays) for _ in pulls]
    )
    files = [
        make_raw_file(
            content,
            team,
            season,
            week,
            _week_start(season, week + rng.choice([0, 1, 60])),
        )
        for (season, week, team), content in zip(pulls, contents, strict=False)
    ]
    nonstandard_keys = [
        "raw/year=2024/week=1/Old_Mill_A&M_plays.json.tmp",
        "raw/year=2024/week=01/padded.json",
        "raw/year=2024/week=1/_hidden.json",
        "raw/year=2024/week=x/Old_Mill_plays.json",
        "raw/backup/year=2024/week=1/Old_Mill_plays.json",
        "../outside.json",
    ]
    return files + [{**files[-1], "object_key": key} for key in nonstandard_keys]


def _generate_responses(rng, base_plays):
    responses = []
    for response_id in range(260):
        season, week = rng.choice(WEEKS)
        valid_payload = _generate_plays_json(
            rng, base_plays, ensure_ascii=False, indent=rng.choice([None, 2])
        )
        responses.append(
            {
                "response_id": response_id,
                "run_no": rng.choice([1, 2]),
                "season": season,
                "week": week,
                "team": rng.choice([*TRACKED_TEAMS, "Old Mill"]),
                "attempt": rng.randint(0, 6),
                "requested_at": utc(2026, 1, 1)
                + timedelta(minutes=rng.randint(0, 200)),
                "http_status": rng.choice([200] * 6 + [None, 302, 404, 429, 499, 500]),
                "retry_after": rng.choice([None, 0, 30]),
                "payload": rng.choice([valid_payload] * 7 + PAYLOADS),
            }
        )
    return responses + rng.sample(responses, 40)
