"""Small input tables of edge-case values. All names and malformed lines are synthetic."""

import random
from datetime import timedelta

from tests.helpers import utc, write_table

LOAD_TIMESTAMPS = [
    utc("2025-01-06 06:00:12.104233"),
    utc("2025-01-06 23:59:59.999999"),
    utc("2025-01-20 06:00"),
    utc("2025-02-01 06:00"),
    utc("2025-02-15 00:00"),
    utc("2025-02-15 00:00:00.000001"),
    utc("2025-03-01 06:00"),
    utc("2025-03-31 06:00"),
]
WORDS = ["Orvandel", "Quistorp", "Bazhenko", "Wyxmere", "Halcyon", "Jurgat"]
LONG_NAME = " ".join(f"{word}{n}" for n, word in enumerate(WORDS * 4))
EMPTY_NAMES = [None, "", "  ", "\t", "\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}"]
NAMES = [
    "Jorvik Meshtalon",
    "MESHTALON, Jorvik",
    "meshtalon\N{NO-BREAK SPACE}jorvik",
    "Jorvik Aldo Meshtalon",
    "Straße Großhandel AG",
    "STRASSE  GROSSHANDEL\tAG",
    "Zoë D'Ávila-Núñez",
    "Zoe\N{COMBINING DIAERESIS} Davila Nunez",
    "Ｚｏｅ ﬁnch Ⅳ",
    "Дмитрий Волков",
    "Οδυσσεύς Παππάς",
    "𠮟田 𡈽子 ヤマダ",
    "Tarn Tarn Shipping 1 Ltd",
    "Tarn Shipping 2 Ltd",
    "Tarn Shipping 22 Ltd.",
    "Tarn Shipping",
    'The "Q\\R" 100% [x]_',
    "X",
    "AB",
    "ABCDEFGHIJKLMNOPQRST",
    "ABCDEFGHIJKLMNOPQXYZ",
    "Line\nBreak Holdings",
    *(LONG_NAME[:size] for size in (56, 63, 64, 65, 66, 200)),
    LONG_NAME,
]
NUMBER_FORMATS = ["{}", "{}", "{}", " {} ", "+{}", "00{}", "{}.7", "{}.", "{}\t\n"]
EXTREME_NUMBERS = [
    "-12.7",
    "-0",
    "9007199254740993",
    "9223372036854775807.9",
    "-9223372036854775808",
]
OVERFLOW_NUMBERS = ["9223372036854775808", "9" * 50]
INVALID_NUMBERS = [
    None,
    "",
    " \t",
    "-0-",
    "1e3",
    ".5",
    "1 2",
    "１２",
    "12\N{NO-BREAK SPACE}",
    *OVERFLOW_NUMBERS,
]
DATES = [
    "1952-02-07",
    " 1952-02-07 ",
    "1952-11-30",
    "2000-02-29",
    "1582-10-10",
    "0001-01-01",
]
INVALID_DATES = [
    None,
    "",
    " ",
    "1900-02-29",
    "0000-01-01",
    "1952-2-7",
    "07/02/1952",
    "1952-02-07\n",
    "1952-13-01",
]
COUNTRIES = [None, "", " ", "Murur", " murur ", "Großland", "Upper Dilsiz"]
REMARKS = [
    "a.k.a. {0}",
    "a.k.a. {0}",
    "a.k.a.{0} ",
    "see a.k.a. \t'{0}'",
    "a.k.a. {0} a.k.a. {1}",
    "a.k.a.\n{0}\na.k.a. {1}",
    'A.K.A. "{0}" F.k.a. {1}',
    "a.k.a.k.a.",
    "a.k.a. ",
    "linked to {0}",
    "linked to  {0}",
    "Linked to {0}",
    "DOB 07 Feb 1952",
    "DOB 29 Feb 2000",
    "DOB 30 Feb 1960",
    "DOB 07 Foo 1952",
    "DOB 1952",
    "DOB 0000",
    "DOB 1961\n",
    "DOB circa 1970",
    "nationality Murur",
    "nationality   Großland ",
    "nationality ",
    "Seat Talab, Upper Dilsiz",
    "",
]
HEADERS = [
    "ent_num,SDN_Name,SDN_Type,Program,Remarks",
    'ENT_NUM,"sdn_name",Program,SDN_TYPE,remarks,Listed.On,run_id,_run_id',
    "Entity_No,SDN_Name,SDN_Type,Program,Remarks",
    "ent_num,sdn_name,,SDN_NAME,remarks, title,a`b,commit,reason",
]
TRUNCATED_LINES = ['7,"', '7,"cut off, here', '8,"ends in \\']
MALFORMED_LINES = [
    "",
    " \t",
    ",",
    *TRUNCATED_LINES,
    '9,"a\\\\","b\\"c\\d"',
    '"",""',
    '3,a"b',
    '3,"a"b,c',
]


class EdgeCaseTableBuilder:
    """Generate tables by sampling the values above. Output is deterministic for a given seed."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def name(self, typo_counts=(0, 0, 1, 2, 4)):
        name = self.pick(NAMES + EMPTY_NAMES)
        for _ in range(self.pick(typo_counts) if name else 0):
            position = self.random.randrange(len(name) + 1)
            name = (
                name[:position]
                + self.pick(["", "e", "k", " ", "ø"])
                + name[position + self.pick([0, 1]) :]
            )
        return name

    def moment(self):
        jitter = self.pick(
            [
                timedelta(0),
                timedelta(0),
                timedelta(microseconds=-1),
                timedelta(microseconds=1),
            ]
        )
        return (
            self.pick(LOAD_TIMESTAMPS)
            + timedelta(hours=self.pick([0, 0, -30, 6, 168, 336]))
            + jitter
        )

    def customer_id(self):
        return self.pick(
            ["HOT", "HOT", "", *(f"C{self.random.randrange(60)}" for _ in range(5))]
        )

    def memo(self):
        return self.pick(
            [
                None,
                "",
                f"for {self.name([0])}/{self.name([0])}\n{self.name()}",
                "tarn shipping " * 3,
            ]
        )

    def person(self):
        return {
            "customer_name": self.name(),
            "dob": self.pick(self.pick([DATES, DATES, INVALID_DATES])),
            "nationality": self.pick(COUNTRIES),
        }

    def record(self):
        remarks = [
            self.pick(REMARKS).format(self.name([0]), self.name())
            for _ in range(self.random.randrange(6))
        ]
        return {
            "sdn_name": self.name([0, 0, 1]),
            "sdn_type": self.pick(
                ["individual", "Individual ", "ENTITY", "vessel", "", None]
            ),
            "program": self.pick(["ALPHA", "alpha", "BETA", None]),
            "title": self.pick([None, None, "", "Director"]),
            "vess_owner": self.pick([None, None, None, self.name([0])]),
            "remarks": self.pick(["; ", ";"]).join(remarks) or None,
        }

    def list_rows(self):
        """Generate list snapshots: load 2 duplicates load 1, load 3 has no valid rows, load 6 replays load 4."""
        records, snapshots = {
            entity_id: self.record() for entity_id in range(1, 21)
        }, []
        for load_index in range(len(LOAD_TIMESTAMPS)):
            records |= {
                self.random.randrange(1, 23 + load_index): self.record()
                for _ in range(4)
            }
            listed_ids = [
                entity_id for entity_id in records if self.random.random() < 0.8
            ]
            snapshot = [
                {"ent_num": self.pick(NUMBER_FORMATS).format(n), **records[n]}
                for n in listed_ids
            ]
            snapshot += [
                {"ent_num": n, **self.record()}
                for n in ["3", "3", *self.random.sample(EXTREME_NUMBERS, 2)]
            ]
            snapshot += [
                snapshot[0],
                {**snapshot[1], "title": "Rival"},
                {**snapshot[2], "program": None},
            ]
            snapshot += [{"ent_num": "99"}]
            rejected = [
                {"ent_num": number, "sdn_name": "Nobody"}
                for number in INVALID_NUMBERS + INVALID_NUMBERS[:2]
            ]
            snapshots.append(
                rejected if load_index == 3 else snapshot + rejected[load_index::4]
            )
        snapshots[2], snapshots[6] = snapshots[1][::-1], snapshots[4]
        return [
            dict(
                row,
                source_name=self.pick(["MAIN", "MIRROR"]),
                run_id=f"run-{n}{self.pick('ab')}",
                ingested_at=ts,
            )
            for n, (ts, snapshot) in enumerate(zip(LOAD_TIMESTAMPS, snapshots))
            for row in snapshot
        ]

    def list_files(self):
        """Generate file metadata: two files share the latest timestamp; others land at or between historical loads."""
        timestamps = [
            utc("2025-04-03"),
            LOAD_TIMESTAMPS[-1],
            utc("2025-02-20"),
            utc("2025-04-01 05:58:21.310442"),
        ]
        return [
            dict(
                file_id=n,
                file_name="list.csv",
                source_name=f"A/B {n}%",
                landed_at=ts,
                header_line=HEADERS[n % 4],
            )
            for n, ts in enumerate([*timestamps, timestamps[0], utc("2025-04-02")])
        ]

    def list_lines(self):
        """Generate raw CSV lines. File 5 has no lines, and file ID 9 has no matching row in ``list_files``."""

        def quote_field(value):
            return (
                '"'
                + (value or "")
                .replace("\n", " ")
                .replace("\\", "\\\\")
                .replace('"', '\\"')
                + '"'
            )

        lines = []
        for file_id in (0, 1, 2, 3, 4, 9):
            texts = [*MALFORMED_LINES, HEADERS[file_id % 4]]
            for _ in range(14):
                record = self.record()
                fields = [
                    record[name]
                    for name in ("sdn_name", "sdn_type", "program", "remarks")
                ]
                extra_fields = list("uvwxy")[: self.random.randrange(6)]
                texts.append(
                    ",".join(
                        [
                            str(self.random.randrange(1, 16)),
                            *map(quote_field, fields),
                            *extra_fields,
                        ]
                    )
                )
            lines += [
                {"file_id": file_id, "line_text": text} for text in texts + texts[-1:]
            ]
        return [{"line_id": n, **line} for n, line in enumerate(lines)]

    def customer_book(self):
        rows = [
            {"customer_id": self.customer_id(), **self.person()} for _ in range(140)
        ]
        return (
            rows
            + rows[:6]
            + [
                {},
                {},
                {"customer_name": NAMES[0]},
                {"customer_name": 'a\\"\r\nb\\', "dob": "\r"},
            ]
        )

    def customer_updates(self):
        updates = [
            {
                "update_id": n,
                "customer_id": self.customer_id(),
                "update_kind": self.pick(["open", "amend", "close", "CLOSE"]),
                "changed_at": self.moment(),
                "received_at": self.moment(),
                **self.person(),
            }
            for n in range(90)
        ]
        return updates + updates[:9]

    def payments(self):
        payments = [
            {
                "payment_id": n,
                "customer_id": self.customer_id(),
                "counterparty_name": self.pick([NAMES[0], self.name(), self.name()]),
                "amount_cents": self.pick([None, 0, -250, 1999, 2**33]),
                "memo": self.memo(),
                "booked_at": self.moment(),
                "received_at": self.moment(),
            }
            for n in range(200)
        ]
        return payments + payments[::7]

    def match_reviews(self):
        return [
            {
                "review_id": n,
                "entity_id": self.pick(["03", "777", "junk", *map(str, range(1, 12))]),
                "listed_name": self.pick(
                    [person["customer_name"], self.name(), self.name()]
                ),
                "is_match": self.pick([True, False, False, None]),
                "reviewed_at": self.moment(),
                **person,
            }
            for n, person in enumerate(self.person() for _ in range(120))
        ]

    def list_lookups(self):
        numbers = [
            *INVALID_NUMBERS[:5],
            *EXTREME_NUMBERS,
            *(self.pick(NUMBER_FORMATS).format(n) for n in range(1, 32)),
        ]
        return [
            {
                "lookup_id": n,
                "ent_num": self.pick(numbers),
                "search_name": self.pick(
                    [
                        self.name(),
                        " " + self.pick(NAMES)[: self.random.randrange(1, 9)],
                        "%",
                    ]
                ),
                "as_of": self.pick([None, *(self.moment() for _ in range(5))]),
            }
            for n in range(90)
        ]

    def romanization_rules(self):
        schemes = {
            "plain": "Д:D М:M И:I Т:T Р:R В:V В:W О:O Л:L К:K :X",
            "groups": "Д:D ДМ:DM ДМИ:DMY МИТ:? ИИ:Y ОВ:OFF Л: ΠΠ:P ΣΣ:SS Σ:S Π:B",
            "": "Ω:O",
        }
        rules = [
            (scheme, *rule.split(":"))
            for scheme, scheme_rules in schemes.items()
            for rule in scheme_rules.split()
        ]
        return [
            dict(zip(("rule_id", "scheme", "letters", "latin"), (n, *rule)))
            for n, rule in enumerate(rules)
        ]

    script_list_rows, script_customers = list_rows, customer_book


def write_tables(folder, table_names, seed=1):
    builder = EdgeCaseTableBuilder(seed)
    for name in table_names:
        write_table(f"{folder}/{name}.parquet", name, getattr(builder, name)())
    return str(folder)
