"""Generate small test tables full of edge cases. All names, tickets and malformed lines are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gangway.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}

NAMES = [
    *(
        "Vald, Mr. Oren",
        "Vald, Mrs. Ina (Ina Pell)",
        " Vald , Miss. Ode",
        'Brume, Master. Tol "Tolly"',
        "Ørn, Dr. Æsa",
    ),
    *(
        "Kest, the Countess. of Nowhere",
        "Kest, MR. Loud",
        "Kest, missing. Title",
        "No Comma Rev. Hob",
        "Untitled, Wen",
    ),
    *(
        ", Mr. Nameless",
        "Back\\slash, Ms. \\",
        "Two\nLines, Mr. Bo\r\nb",
        "Long, Mr. " + "x" * 6000,
        "",
        " ",
        None,
    ),
    *(
        "Café, Mrs. Decomposed",
        "Café, Mrs. Composed",
        "\tTab, Sir. Ed\t",
        "😀, Lady. Emoji",
    ),
]
TICKETS = ["BLK 70001"] * 6 + [
    "K/7 104040",
    "007",
    "7",
    "LINE",
    "qv 12",
    "QV 12",
    "1" * 30,
    "٣٤ 5",
    "",
    " ",
    None,
]
CABINS = [None] * 8 + [
    "A1",
    "C22 C24",
    "D4",
    "F G6",
    "T",
    " B5",
    "c3",
    "",
    "Unknown",
    "😀1",
    "`x.y`",
]
LABELLED_HEADER = (
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
)
CSV_RECORD_SUFFIXES = [
    '3,"Vald, Mr. Oren",male,22,1,0,007,7.25,,S',
    '1,"Brume, Master. Tol ""Tolly""", male ,-0.5,0,0,K/7 1,0,"C22, C24",C',
    '"2","","female","","0","0","\\","12","",""',
    ',"' + 'long ""name"", ' * 900 + '",,,,,,,,',
    "3,Ørn 😀 x,male,1,0,0,1,1,,Q",
    '3,"Unclosed,male,22,1,0,1,7.25,,S',
    '3,Stray"quote,male,22,1,0,1,7.25,,S',
    '3,"Closed"early,male,22,1,0,1,7.25,,S',
    "3,Too,few",
    "3,Too,many,male,22,1,0,1,7.25,,S",
    *(
        f"3,Odd age,male,{age},1,0,1,7.25,,S"
        for age in ("1e3", " 4", "+4", ".5", "5.", "NaN", "٣", "9" * 400)
    ),
    *(
        f"3,Odd count,male,4,{count},0,1,7.25,,S"
        for count in ("1.0", 2**31 - 1, 2**31, -(2**31), "-", "00")
    ),
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write every input table to ``folder`` as three Parquet files each, and return the folder path."""
    rng = random.Random(seed)
    past_passengers = [_make_passenger(rng, 5000 + i) for i in range(120)]
    known_ids = [row["passenger_id"] for row in past_passengers]
    tables = {
        "passengers_train": [
            _make_labelled_passenger(rng, key)
            for key in [*range(-20, 380), 2**40, 2**63 - 1, -(2**63)]
        ],
        "passengers_score": [
            _make_passenger(rng, key, unseen=True) for key in range(370, 520)
        ],
        "passengers_past": past_passengers,
        "passenger_feed": _add_duplicates(
            rng, [_make_feed_message(rng, i) for i in range(200)]
        ),
        "manifest_lines": _make_manifest_lines(rng),
        "holdout_scores": _make_holdout_scores(rng, [*known_ids, 1, 2]),
        "member_scores": _add_duplicates(
            rng, _make_member_scores(rng, [*known_ids[:100], 3])
        ),
        "outcome_reports": _add_duplicates(
            rng,
            [_make_outcome_report(rng, i, [*known_ids[10:], 4]) for i in range(220)],
        ),
        "training_logs": _make_training_logs(),
        "display_names": [
            {"feature": feature, "display_name": name}
            for feature, name in [
                ("num__age", "Years, lived."),
                ("num__fare", "years, LIVED."),
                ("NUM__FAMILY_SIZE", "Wrong case"),
                ("cat_onehot__sex_male", "`♂`"),
                ("bin__is_alone", "survived"),
            ]
        ],
        "orders": [_make_order(rng, key) for key in range(200)],
        "embeddings": [_make_embedding(rng, key) for key in range(120)],
    }
    for table_name, rows in tables.items():
        rng.shuffle(rows)
        write_table(folder, table_name, [rows[part::3] for part in range(3)])
    return str(folder)


def write_table(folder: Path, table_name: str, parts: list[list[dict]]) -> None:
    """Append one Parquet file to the table for each list of rows in ``parts``."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[table_name].items()]
    )
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    for rows in parts:
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )


def _make_passenger(
    rng: random.Random, passenger_id: int, unseen: bool = False
) -> dict:
    edge_case_fares = [None, math.nan, 0.0, -0.0, 7.25, 7.25 + rng.randrange(30) * 1e-5]
    fares = [*edge_case_fares, *(round(rng.expovariate(0.03), 4) for _ in range(8))]
    edge_case_ages = [None, math.nan, 0.0, 12.0, 20.0, 30.0, 50.0, -1.0]
    return {
        "passenger_id": passenger_id,
        "pclass": rng.choice([1, 2, 3, 3]),
        "full_name": rng.choice(NAMES + ["Nova, Dona. Unseen"] * unseen),
        "sex": rng.choice(
            ["male"] * 6
            + ["female"] * 5
            + ["Male", "", "missing", None]
            + ["female "] * unseen
        ),
        "age": rng.choice(
            [*edge_case_ages, *(rng.randrange(1, 320) / 4 for _ in range(6))]
        ),
        "sibsp": rng.choice([0, 0, 0, 1, 1, 8]),
        "parch": rng.choice([0, 0, 0, 0, 2, 9]),
        "ticket": rng.choice([*TICKETS, str(rng.randrange(100))]),
        "fare": rng.choice(fares),
        "cabin": rng.choice(CABINS),
        "embarked": rng.choice(
            ["S", "S", "C", "C", "Q", "s", "a.b`c", None] + ["V"] * unseen
        ),
    }


def _make_labelled_passenger(rng: random.Random, passenger_id: int) -> dict:
    row = _make_passenger(rng, passenger_id)
    return {
        **row,
        "survived": int(
            rng.random() < 0.65 - 0.2 * row["pclass"] + 0.45 * (row["sex"] == "female")
        ),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    """Pick from a small set of timestamps at or just before midnight."""
    return datetime(2025, 3, 30) + timedelta(
        days=rng.randrange(3), microseconds=rng.choice([-1, 0])
    )


def _make_feed_message(rng: random.Random, message_id: int) -> dict:
    passenger_id = 500 if message_id % 3 == 0 else rng.randrange(480, 560)
    return {
        "message_id": message_id,
        **_make_passenger(rng, passenger_id, unseen=True),
        "changed_at": _random_timestamp(rng),
    }


def _make_outcome_report(
    rng: random.Random, report_id: int, passenger_ids: list[int]
) -> dict:
    outcome = rng.choice([0, 0, 1, 1, None])
    return dict(
        report_id=report_id,
        passenger_id=rng.choice(passenger_ids),
        survived=outcome,
        reported_at=_random_timestamp(rng),
    )


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate 10% of the rows, and add skew by repeating the first row to fill about a third of the table."""
    return rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)


def _random_probability(rng: random.Random) -> float | None:
    edge_cases = [
        None,
        math.nan,
        0.0,
        -0.0,
        0.5,
        1.0,
        0.07,
        0.29,
        0.57,
        math.nextafter(0.57, 1),
    ]
    return (
        rng.choice(edge_cases)
        if rng.random() < 0.3
        else round(rng.random(), rng.choice([1, 2, 9]))
    )


def _make_holdout_scores(rng: random.Random, passenger_ids: list[int]) -> list[dict]:
    rows = [
        dict(
            run_id=run_id,
            fold=1 + key % 4,
            passenger_id=key,
            survived=rng.randrange(2),
            probability=_random_probability(rng),
        )
        for run_id, size in enumerate([len(passenger_ids), 60, 30, 20, 1])
        for key in passenger_ids[:size]
    ]
    overrides = {
        (1, 1): {"probability": math.nan},
        (1, 2): {"survived": 1},
        (2, 1): {"survived": 0, "probability": 0.1},
    }
    overrides |= {(3, fold): {"survived": 0} for fold in range(1, 5)}
    return [row | overrides.get((row["run_id"], row["fold"]), {}) for row in rows]


def _make_member_scores(rng: random.Random, passenger_ids: list[int]) -> list[dict]:
    boundary_scores = [
        [0.1, 0.9, 0.3, 0.7, 0.5],
        [0.4, 0.6],
        *([edge] * 3 for edge in (0.0, 0.2, 0.3, 0.4, 0.6, 0.8, 1.0)),
    ]
    random_scores = [
        [_random_probability(rng) for _ in range(rng.choice([1, 3, 5, 6]))]
        for _ in passenger_ids[len(boundary_scores) :]
    ]
    return [
        {
            "passenger_id": key,
            "model_id": model_id,
            "probability": probability,
            "scored_at": _random_timestamp(rng),
        }
        for key, probabilities in zip(passenger_ids, boundary_scores + random_scores)
        for model_id, probability in zip(
            rng.sample(range(1, 8), len(probabilities)), probabilities
        )
    ]


def _make_training_logs() -> list[dict]:
    log_entries = [
        (1, "val_accuracy", [0.5, math.nan, 0.75, None]),
        (1, "accuracy", [0.99]),
        (1, "val_loss", [0.4, math.nan, 0.4, 0.6]),
        (1, "loss", [0.7, 0.5, 0.3, 0.2]),
        (2, "val_loss", [math.nan, None]),
        (6, "val_loss_3", [0.7, 0.5]),
        (2, "val_accuracy", []),
        (3, "val_accuracy", None),
        (4, "val_accuracy_1", [0.9]),
        (5, "val_accuracy", [math.nan]),
        (6, "val_accuracy", [0.625]),
    ]
    return [
        dict(
            model_id=model_id,
            run_id=1,
            fold=model_id,
            metric=metric,
            epoch_values=values,
        )
        for model_id, metric, values in log_entries
    ]


def _make_manifest_lines(rng: random.Random) -> list[dict]:
    unlabelled_header = LABELLED_HEADER.replace("Survived,", "")
    prefixes = [
        "1,0,",
        "9223372036854775807,1,",
        "9223372036854775808,1,",
        '"-3","1",',
        ",1,",
        "4,2,",
        "5,,",
        "6,yes,",
    ]
    labelled_lines = ["1,1," + suffix for suffix in CSV_RECORD_SUFFIXES] + [
        prefix + CSV_RECORD_SUFFIXES[0] for prefix in prefixes
    ]
    files = [
        (True, [LABELLED_HEADER, *labelled_lines, "", None, LABELLED_HEADER, " "]),
        (
            False,
            [
                unlabelled_header,
                *("7," + suffix for suffix in CSV_RECORD_SUFFIXES),
                LABELLED_HEADER,
            ],
        ),
        (False, [unlabelled_header]),
        (True, [None, "1,1," + CSV_RECORD_SUFFIXES[0]]),
        (
            False,
            [
                'id,"a ""b""",,id',
                "1,2.5,,999999999999999999",
                '2,"",,1000000000000000000',
                "3,4",
            ],
        ),
        (False, ['"broken header', "1"]),
    ]
    return [
        dict(
            file_id=file_id,
            line_no=line_no,
            labelled=has_label,
            line_text=text and text + rng.choice(["", "\r"]),
        )
        for file_id, (has_label, lines) in enumerate(files)
        for line_no, text in enumerate(lines, 1)
    ]


def _make_order(rng: random.Random, order_key: int) -> dict:
    return {
        "o_orderkey": order_key,
        "o_custkey": rng.choice([None, 1, 1, 1, rng.randrange(40)]),
        "o_orderstatus": rng.choice(["F", "F", "O", "f", None]),
        "o_totalprice": rng.choice(
            [
                None,
                math.nan,
                math.inf,
                -math.inf,
                *(rng.uniform(-10, 1e6) for _ in range(5)),
            ]
        ),
        "o_orderpriority": rng.choice(
            ["1-URGENT", "1-urgent", "", "missing", "😀", "￮", None]
        ),
    }


def _make_embedding(rng: random.Random, vec_id: int) -> dict:
    def sample_component() -> float | None:
        return rng.choice(
            [None, math.nan, math.inf, *(rng.gauss(0, 1) for _ in range(20))]
        )

    values = [0.1, *(sample_component() for _ in range(rng.randrange(15)))]
    return dict(
        vec_id=vec_id,
        embedding=rng.choice([None, [], *[values] * 10]),
        label=rng.choice([None, -1, 0, 3, 3]),
    )
