"""A small support desk test dataset with edge cases. All emails, names and reviews are synthetic."""

import csv
import io
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from tests.support import save_table

MISSING = "__MISSING__"
MONDAY = datetime(2025, 3, 31, tzinfo=timezone.utc)
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
COMBINING_ACUTE = "\N{COMBINING ACUTE ACCENT}"

TOPICS = {
    ("Defect", "Install", "Stuck"): "download frozen spinner stuck",
    ("Defect", "Install", "Crash"): "download crash closes abruptly",
    ("Defect", "Payment", "Declined"): "card declined bank checkout",
    ("Request", "Payment", "Refund"): "refund money back purchase",
    ("Request", "Account", "Delete"): "delete profile erase forever",
    ("Question", "Account", "Région"): "région country moving abroad",
}
FILLER_WORDS = "today again phone please laptop yesterday still really".split()
EXPORT_HEADER = "Ticket id,Interaction id,Ticket Summary,Interaction content,Type 1,Type 2,Type 3,Type 4"

SCHEMAS = {
    "interactions": "row_id bigint, ticket_id bigint, interaction_id bigint, ticket_summary string,"
    " interaction_content string, type_1 string, type_2 string, type_3 string, type_4 string,"
    " source_file string",
    "ticket_exports": "file_name string, csv_text string",
    "message_uploads": "file_name string, csv_text string",
    "new_messages": "message_id bigint, ticket_summary string, interaction_content string,"
    " sent_at timestamp",
    "label_chains": "case_id bigint, model string, ticket_id bigint, ticket_summary string,"
    " text_combined string, y2_true string, y3_true string, y4_true string, y2_pred string,"
    " y3_pred string, y4_pred string, y2_conf double, y3_conf double, y4_conf double",
    "prediction_log": "log_id bigint, message_id bigint, input_summary string,"
    " y2_predicted string, y2_confidence double, y3_predicted string, y3_confidence double,"
    " y4_predicted string, y4_confidence double, model_name string, model_version string,"
    " prediction_timestamp_utc timestamp",
    "label_feedback": "feedback_id bigint, message_id bigint, reviewed_at timestamp,"
    " verdict string, ticket_summary string, interaction_content string, type_2 string,"
    " type_3 string, type_4 string",
}

EDGE_CASE_TEXTS = [
    (None, None),
    ("", ""),
    (IDEOGRAPHIC_SPACE, f"\t{NO_BREAK_SPACE}\r\n"),
    (f"RE: [Cafe{COMBINING_ACUTE}] ﬁnal™ 12:30", "Re: "),
    (
        "Fwd : проблема 😀",
        "Dear customer, hı! Quorvexa Kundenservice, éhello *****(PHONE) \n",
    ),
    ("Store: éRe: x", "a Re: b RE: a *****(PERSON) Support issue submit b"),
    ("x" * 300, 'log line \\ "quoted", ' * 3000 + "refund"),
]


def _add_label_noise(
    draw: random.Random, labels: tuple, keep_weight: int, *noise_labels: str | None
) -> list:
    """Randomly replace some labels with one of the noise labels."""
    return [draw.choice([label] * keep_weight + list(noise_labels)) for label in labels]


def _generate_email(draw: random.Random) -> tuple[tuple[str, str, str], str, str]:
    label_path = draw.choice(list(TOPICS))
    words = draw.sample(TOPICS[label_path].split(), 3)
    body = f"Hello, {words[1]} {' '.join(draw.sample(FILLER_WORDS, 3))} {words[2]} {words[2]}. Thank you"
    quoted = draw.choice(
        ["", "", " Re: any news?", "\nQuorvexa Customer Support team,"]
    )
    return (
        label_path,
        f"{draw.choice(['', 'RE: '])}{words[0].title()} [Desk]",
        body + quoted,
    )


def _confidence(draw: random.Random) -> float | None:
    return draw.choice(
        [None, math.nan, 0.3, 0.4, 0.5, 0.7, 1.0, draw.random(), draw.random()]
    )


def _generate_timestamp(draw: random.Random) -> datetime:
    """Return a timestamp at or just before midnight, so ties and boundary cases are common."""
    return MONDAY + timedelta(days=draw.randrange(42), microseconds=-draw.randrange(2))


def _generate_interactions(draw: random.Random) -> list[tuple]:
    records = []
    for _ in range(240):
        (y2, y3, y4), summary, content = _generate_email(draw)
        ticket_id = draw.choice([7, draw.randrange(100), draw.randrange(100)])
        y2 = draw.choice([y2, y2, y2, f" {y2}{NO_BREAK_SPACE}"])
        y3, y4 = _add_label_noise(draw, (y3, y4), 12, None, " ", MISSING)
        records.append(
            (ticket_id, summary, content, draw.choice(["Shop", None, " "]), y2, y3, y4)
        )
    records += [
        (7, *texts, "Shop", "Request", None, "Refund") for texts in EDGE_CASE_TEXTS
    ]
    records += [
        (None, "Refund", "money back", "nan", "Request", "Payment", "Refund")
    ] * 2
    records += [
        (7, "typo", "any news?", "Shop", y2, "", "") for y2 in ("Reqeust", "defect")
    ]
    unlabelled = [
        (7, "first", "any news?", "Shop", y2, "Odd", "Odd") for y2 in (None, "", "\t")
    ]
    return [
        (3 * index, ticket_id, None, *rest, f"desk_{draw.randrange(4)}.csv")
        for index, (ticket_id, *rest) in enumerate(unlabelled + records + records[:3])
    ]


def _to_csv(header: str, records: list[tuple]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    return f"{header}\n{buffer.getvalue()}"


def _generate_exports(draw: random.Random) -> list[tuple]:
    records = [row[1:-1] for row in _generate_interactions(draw)]
    reordered_header = (
        ",".join(reversed(EXPORT_HEADER.split(","))) + ",Channel,Unnamed: 9,"
    )
    return [
        ("plain.csv", _to_csv(EXPORT_HEADER, records[:150])),
        (
            "reordered.csv",
            _to_csv(reordered_header, [(*reversed(r), "web") for r in records[150:]]),
        ),
        (
            "spaced.csv",
            f'\N{BOM}\n{EXPORT_HEADER.replace(",", ", ")}\r\n\r\n1, N/A, "a, b"\n2',
        ),
        (
            "lower_case.csv",
            _to_csv(EXPORT_HEADER.replace("Type 2", "type 2"), records[:2]),
        ),
        ("header_only.csv", EXPORT_HEADER + ",\n\n"),
        ("empty.csv", ""),
    ]


def _generate_uploads(draw: random.Random) -> list[tuple]:
    texts = [_generate_email(draw)[1:] for _ in range(12)] + EDGE_CASE_TEXTS
    header = "Ticket Summary,Interaction content"
    edge_case_ids = ["m1", "m1", "", "NULL"]
    rows_with_ids = [
        (index, *pair, draw.choice(edge_case_ids)) for index, pair in enumerate(texts)
    ]
    return [
        ("numbered.csv", _to_csv(header, texts)),
        ("two ids.csv", _to_csv(f"Ticket id,{header},row_id", rows_with_ids)),
        ("spaced.csv", _to_csv(header.replace(",", ", "), texts)),
        ("header_only.csv", header),
        ("empty.csv", ""),
    ]


def _generate_messages(draw: random.Random) -> list[tuple]:
    texts = [_generate_email(draw)[1:] for _ in range(90)] + [
        ("Lost parcel", "courier lost parcel")
    ] * 8
    rows = [
        (index, *pair, _generate_timestamp(draw))
        for index, pair in enumerate(texts + EDGE_CASE_TEXTS)
    ]
    rows += [
        (500, "Refund", "money back", None),
        (501, "?", None, MONDAY + timedelta(weeks=6)),
    ]
    return rows + rows[:5] + rows[-2:]


def _generate_chain_predictions(draw: random.Random) -> list[tuple]:
    rows = []
    for case_id in range(60):
        label_path = draw.choice(list(TOPICS))
        for model in ["rf", "lr", "Svm"][: draw.randint(1, 3)]:
            y_true = _add_label_noise(draw, label_path, 4, MISSING)
            y_true[2] = MISSING if model == "Svm" else y_true[2]
            y_pred = _add_label_noise(
                draw, label_path, 4, "Payment", "accuracy", MISSING
            )
            texts = [draw.choice([None, "", " ", "😀" * 130]) for _ in range(2)]
            confidences = [_confidence(draw) for _ in label_path]
            ticket_id = draw.choice([None, 1])
            rows.append(
                (case_id, model, ticket_id, *texts, *y_true, *y_pred, *confidences)
            )
    return rows


def _generate_prediction_log(draw: random.Random) -> list[tuple]:
    rows = []
    for log_id in range(400):
        label_path = _add_label_noise(
            draw, draw.choice(list(TOPICS)), 5, "Novel", MISSING
        )
        predictions = [
            value for label in label_path for value in (label, _confidence(draw))
        ]
        message_id = draw.choice([None, 5, 5, *(draw.randrange(120) for _ in range(4))])
        version = draw.choice(["lr", "lr", "rf"])
        rows.append(
            (
                log_id,
                message_id,
                None,
                *predictions,
                "a+b+c",
                version,
                _generate_timestamp(draw),
            )
        )
    return rows + rows[::20] + rows[:1] * 50


def _generate_reviews(draw: random.Random) -> list[tuple]:
    rows = []
    for feedback_id in range(150):
        label_path, summary, content = _generate_email(draw)
        labels = [
            draw.choice([label] * 6 + [f"{IDEOGRAPHIC_SPACE}{label}", None, " "])
            for label in label_path
        ]
        verdict = draw.choice(
            ["approved"] * 6 + ["Approved", "rejected", "pending", None]
        )
        message_id = draw.choice([None, 5, *(draw.randrange(150) for _ in range(6))])
        rows.append(
            (
                feedback_id,
                message_id,
                _generate_timestamp(draw),
                verdict,
                summary,
                content,
                *labels,
            )
        )
    return rows + rows[::10]


def write_tables(data_dir: Path, empty: bool = False) -> None:
    """Write all seven tables with their rows in random order."""
    generators = (
        _generate_interactions,
        _generate_exports,
        _generate_uploads,
        _generate_messages,
        _generate_chain_predictions,
        _generate_prediction_log,
        _generate_reviews,
    )
    for (name, schema), generate_rows in zip(SCHEMAS.items(), generators, strict=True):
        draw = random.Random(name)
        rows = [] if empty else generate_rows(draw)
        draw.shuffle(rows)
        save_table(data_dir, name, schema, rows)
