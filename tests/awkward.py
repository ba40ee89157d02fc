"""Small synthetic tables with a high rate of invalid values and ties.

Low-cardinality values produce duplicate ids, tied dates and offsetting amounts. Keys are skewed:
one hospital, one patient and one diagnosis each account for about a third of the claims.
CSV lines are deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta

from claimstar.functions.rules import PAYERS
from claimstar.schemas import FEED_SCHEMAS

_PROVIDERS = [*range(1, 25), 2**40, -5]
_PATIENTS = [*(f"P{n}" for n in range(1, 60)), "p1", " P1", "", "Pé"]
_CODES = [*(f"A0{n}" for n in range(1, 9)), "a01", ""]
_PAYERS = [*PAYERS * 4, "medicare", " Self-Pay ", "ſelf-pay", "", "Other " * 300]
_STATES = ["AA", "AA", "BB", "CC", "aa", " AA", "", "ÄÖ", "😀", "￮"]
_EDGE_CASE_AMOUNTS = [
    0.0,
    0.01,
    -0.01,
    1.25,
    -1.25,
    18699.99,
    18700.0,
    22000.0,
    22000.01,
    98765432109.87,
]
_NAMES = [
    "North",
    "South",
    'St. A\'s, "East"',
    " padded ",
    "back\\",
    "a\nb",
    "a\r\nb",
    "a\rb",
    '"',
]
_STAY_DAYS = [0, 0, 1, 1, 2, 3, 5, 8, 15, 16, 30, 31, 70, -2]
_MALFORMED_FIELDS = [
    *(
        "",
        '""',
        "NaN",
        "nan",
        "x",
        " 1",
        "1 ",
        "+1",
        "1.",
        ".5",
        "1e3",
        "007",
        "-0",
        "1.005",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "１",
        "$5",
        '"1,000"',
    ),
    *(
        "2023-02-29",
        "2024-02-29 23:59:59",
        "2024-02-29 24:00:00",
        "2024-2-9",
        "0000-01-01",
    ),
    *('a"b', '"a"b', '"a""b"', '"open', '"a\\"', "a,b"),
]


class _RandomDataGenerator(random.Random):
    def among(self, values, hot=False):
        """Pick a random value or null. With ``hot``, force the first value a third of the time."""
        if hot and self.random() < 1 / 3:
            return values[0]
        return None if self.random() < 0.06 else self.choice(values)

    def day(self):
        start = self.choice([date(2022, 12, 20), date(2023, 12, 20), date(2024, 2, 20)])
        return start + timedelta(days=self.randrange(40))

    def moment(self):
        midnight = datetime.combine(self.day(), datetime.min.time())
        offsets = [
            timedelta(0),
            timedelta(0),
            timedelta(hours=2.5),
            timedelta(microseconds=-1),
        ]
        return (
            midnight
            + self.choice(offsets)
            + timedelta(days=self.choice([0, 0, 0, 150]))
        )

    def amount(self):
        typical_amount = self.randrange(100_000, 900_000) / 100
        return (
            self.among(_EDGE_CASE_AMOUNTS) if self.random() < 0.25 else typical_amount
        )

    def claim(self):
        admit_date = self.day()
        days = self.choice(_STAY_DAYS)
        claim_no = self.randrange(450)
        return {
            "claim_id": self.among(
                [f"C{claim_no}"] * 14 + ["C0", "C0", f" c{claim_no}", "", " ", "ß"]
            ),
            "provider_id": self.among([*_PROVIDERS, 99], hot=True),
            "patient_id": self.among([*_PATIENTS, "P98", "P99"], hot=True),
            "diagnosis_code": self.among([*_CODES, "Z99"], hot=True),
            "admit_date": self.among([admit_date]),
            "discharge_date": self.among([admit_date + timedelta(days=days)]),
            "length_of_stay": self.among(
                [days] * 12 + [days + 1, -3, 3_000_000, -(2**40)]
            ),
            "covered_charges": self.amount(),
            "avg_payment": self.amount(),
            "payer_type": self.among(_PAYERS),
            "compared_to_national": self.among(
                ["Above", "Same", "Below", "same ", "", "n/a"]
            ),
            "readmission_flag": self.among([0, 0, 0, 1, 1, 9]),
        }

    def hospital(self):
        n = self.randrange(12)
        return {
            "provider_id": self.among(_PROVIDERS, hot=True),
            "hospital_name": self.among(_NAMES),
            "address": self.among(
                [f"{n} Elm Way", f" {n} ELM WAY", f"{n} Élm", " ", ""]
            ),
            "city": self.among(["Exampleton", "#Sampleby", ""]),
            "state": self.among(_STATES),
            "zip_code": self.among(["00123", "00123 ", "123", ""]),
            "phone": self.among(
                [f"(000) 555-01{n:02}", f"000.555.01{n:02}", "555", "none"]
            ),
            "hospital_type": self.among(["Rural", "Teaching", ""]),
            "bed_count": self.among([10, 250, 0, -1]),
        }

    def patient(self, ids):
        return {
            "patient_id": self.among(ids, hot=True),
            "age": self.among(
                [-1, 17, 18, 29, 30, 44, 45, 59, 60, 74, 75, 95, 96, 999]
            ),
            "gender": self.among(["F", "M"]),
            "race": self.among(["Group A", ""]),
            "state": self.among(_STATES[:3]),
            "insurance_type": self.among(PAYERS[:2]),
        }

    def diagnosis(self):
        return {
            "diagnosis_code": self.among(_CODES),
            "diagnosis_name": self.among(
                ["Fever", "Cough", "β rash", "Sprain, mild", ""]
            ),
            "category": self.among(["Infection", "infection", "Injury"]),
            "avg_los_days": self.among([2.5, 4.0, 7.5, 0.1, 0.0, -1.0]),
        }

    def feed(self, rows):
        """Assign each row a unique random ``feed_pos`` from the full bigint range."""
        candidates = {
            self.randrange(-(2**bits), 2**bits) for bits in (9, 18, 42, 63) * len(rows)
        }
        positions = self.sample(sorted(candidates), len(rows))
        return [row | {"feed_pos": position} for row, position in zip(rows, positions)]

    def log(self, rows):
        """Add an increasing update id and a timestamp to each row, then duplicate some rows."""
        updates = [
            row | {"update_id": 3 * n, "updated_at": self.moment()}
            for n, row in enumerate(rows)
        ]
        return updates + self.sample(updates, len(updates) // 8)

    def line(self, row, header):
        fields = []
        for value in row.values():
            text = (
                ""
                if value is None
                else str(value).replace("\n", " ").replace("\r", " ")
            )
            should_quote = self.random() < 0.1 or '"' in text or "," in text
            fields.append('"' + text.replace('"', '""') + '"' if should_quote else text)
        if self.random() < 0.5:
            fields[self.randrange(len(fields))] = self.choice(_MALFORMED_FIELDS)
        text = ",".join(fields)
        return self.choice(
            [text] * 20 + ["", text + ",", text[: len(text) // 2], header]
        )

    def delivery(self, tables):
        """Generate CSV lines for three interleaved files per feed, one with a reversed header.

        Also includes a header-only file per feed and one file from an unknown feed.
        """
        headers, lines = [("notes", "notes.csv", "text")], [
            ("notes", "notes.csv", "ignore me")
        ]
        for feed, schema in FEED_SCHEMAS.items():
            header = ",".join(schema.names)
            file_names = [f"{feed}_1.csv", f"{feed} 2+%é.csv", f"{feed}_swapped.csv"]
            file_headers = [header, header, ",".join(reversed(schema.names))]
            headers += [
                (feed, name, text) for name, text in zip(file_names, file_headers)
            ]
            headers.append((feed, f"{feed}_bare.csv", header))
            for row in tables[feed]:
                (name,) = self.choices(file_names, weights=[5, 4, 1])
                lines.append(
                    (feed, name, self.line({n: row[n] for n in schema.names}, header))
                )
        return [
            {"line_id": 5 * n, "feed": feed, "file_name": name, "line_text": text}
            for n, (feed, name, text) in enumerate(headers + lines)
        ]


def generate_edge_case_tables(seed):
    rng = _RandomDataGenerator(seed)
    claims = [rng.claim() | {"submitted_at": rng.moment()} for _ in range(700)]
    claims += [
        row | {"claim_id": f"D{n}"}
        for n, row in enumerate(rng.choices(claims[:40], k=60))
    ]
    update_kinds = ["add", "replace", "replace", "void", "VOID"]
    tables = {
        "claims": rng.feed(claims + rng.choices(claims, k=60)),
        "hospitals": rng.feed([rng.hospital() for _ in range(70)]),
        "patients": rng.feed([rng.patient(_PATIENTS) for _ in range(140)]),
        "diagnoses": rng.feed([rng.diagnosis() for _ in range(25)]),
        "claim_updates": rng.log(
            [rng.claim() | {"update_kind": rng.among(update_kinds)} for _ in range(400)]
        ),
        "patient_updates": rng.log(
            [rng.patient([*_PATIENTS, "P99"]) for _ in range(250)]
        ),
    }
    return tables | {"feed_lines": rng.delivery(tables)}
