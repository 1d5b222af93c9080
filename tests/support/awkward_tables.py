"""Generate small raw tables with edge cases: nulls, ties, extreme values and skewed keys.

All data is synthetic, including the deliberately corrupted messages and files.
"""

import json
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from aislewise.sources.feeds import FEEDS, INVENTORY, ORDERS, SURVEY
from tests.support.tables import utc

# The last two labels sort differently by code point than by UTF-16 code unit.
EDGE_CASE_LABELS = [
    None,
    "",
    "  ",
    "\tx",
    "x\u00a0",
    'a,"b"',
    "c\\d",
    "e\u0301",
    "é",
    "\uff21",
    "😀",
]
EDGE_CASE_INTEGERS = [
    None,
    "",
    "-2.9",
    ".5",
    "7.",
    " 6 ",
    "1e2",
    "NaN",
    "2147483647",
    "-2147483648",
]
EDGE_CASE_NUMBERS = [None, "", " 4", "4.0", "3.5", "1e1", "-1", "NaN", "n/a", "4/5"]
EDGE_CASE_DATES = [
    None,
    "tbd",
    "2024",
    "2024-3",
    "2024-02-30",
    "06/03/2024",
    "1970-01-01",
    " 2024-3-6 ",
]


class _EdgeCaseDataGenerator:
    def __init__(self):
        self.random = random.Random(7)

    def pick(self, common_values, edge_cases, edge_case_rate=0.15):
        """Sample a common value or, less often, an edge case; skew towards ``common_values[0]``."""
        if self.random.random() < edge_case_rate:
            return self.random.choice(edge_cases)
        return (
            common_values[0]
            if self.random.random() < 0.4
            else self.random.choice(common_values)
        )

    def label(self, *common_values):
        return self.pick(
            [*common_values, f" {common_values[0].lower()} "], EDGE_CASE_LABELS
        )

    def key(self, prefix):
        return self.pick(
            [f"{prefix}{number}" for number in range(120)], [None, f" {prefix}1", ""]
        )

    def integer(self, upper_bound):
        return self.pick(
            [f"{number}.0" for number in range(3, upper_bound)], EDGE_CASE_INTEGERS
        )

    def date(self):
        month = self.random.choice([1, 2, 3, 6])
        day = self.random.randint(1, 12)
        time_suffix = self.random.choice(
            ["", " 08:00:00", "T08:00:00", " 17:30:00.25", " noon"]
        )
        return self.pick([f"2024-{month:02}-{day:02}{time_suffix}"], EDGE_CASE_DATES)

    def instant(self, step, num_steps):
        return utc(2024, 10, 27) + step * self.random.randrange(num_steps)

    def order(self):
        values = (
            self.key("SO"),
            self.label("North", "South", "Dock"),
            self.label("Hills", "Côte"),
            self.label("Cable", "Plug", "Fan", "two\r\nlines"),
            self.integer(40),
            self.date(),
            self.date(),
            self.integer(10),
            self.label("Pending", "Delayed", "Delivered"),
        )
        return dict(zip(ORDERS.columns, values))

    def stock_count(self):
        cost = self.pick(
            [f"{self.random.uniform(5, 9):.1f}"], [*EDGE_CASE_NUMBERS, "900", "1,5"]
        )
        values = (
            self.key("LOT"),
            self.label("North", "South", "Dock"),
            self.label("Cable", "Plug", "Lamp"),
            self.integer(90),
            self.integer(60),
            self.label("Acme", "Bolt"),
            self.date(),
            cost,
        )
        return dict(zip(INVENTORY.columns, values))

    def answers(self):
        free_text = [f"because {number}" for number in range(14)]
        values = (
            self.label("Weekly", "Monthly", "Hardly ever"),
            self.label("Daily", "Weekly", "Seldom"),
            self.label("Usually", "Seldom"),
            self.label(
                "Too dear", "Too  DEAR", "Too slow", "nan", "two\nlines", *free_text
            ),
            self.pick("31245", EDGE_CASE_NUMBERS),
            self.label("No", "Sometimes", "Yes"),
            self.label("Yes", "Sometimes", "No"),
            self.pick("41235", EDGE_CASE_NUMBERS),
            self.pick("21345", EDGE_CASE_NUMBERS),
        )
        return dict(zip(SURVEY.columns, values))

    def response(self, response_id):
        submitted_at = self.pick(
            [self.instant(timedelta(hours=1201), 6)], [None, utc(2024, 12, 1)]
        )
        return {
            "response_id": response_id,
            "submitted_at": submitted_at,
            **self.answers(),
        }

    def update(self, update_id):
        return {
            "update_id": update_id,
            "received_at": self.instant(timedelta(1), 9),
            **self.order(),
        }

    def message(self, sequence_number):
        keys = (
            "purchase_frequency",
            "browsing_frequency",
            "cart_completion",
            "abandonment_reason",
        )
        fields = dict(zip(keys, self.answers().values()))
        fields["satisfaction"] = self.pick(
            [3, 4, 4.0, "4"], [None, float("nan"), "n/a"]
        )
        body = json.dumps(fields, ensure_ascii=sequence_number % 2 == 0).encode()
        invalid_bodies = [
            None,
            b"",
            b"{}",
            b"[]",
            b"null",
            b"\xff",
            body[:-9],
            body + b"x",
            body.upper(),
        ]
        return {
            "sequence_number": sequence_number,
            "partition_id": self.pick([0, 1], [2]),
            "enqueued_time": self.instant(timedelta(minutes=90), 260),
            "publisher": self.label("shop", "kiosk"),
            "body": self.pick(
                [body], [*invalid_bodies, b'{"abandonment_reason": NaN}']
            ),
        }

    def arrival(self, delivery_id, message):
        delay = timedelta(
            minutes=self.pick([0, 29, 30], [-1, 90, 3 * 24 * 60, 9 * 24 * 60])
        )
        return {
            "delivery_id": delivery_id,
            "arrived_at": message["enqueued_time"] + delay,
            **message,
        }

    def delivery(self, file_id):
        feed = self.random.choice(FEEDS)
        make_record = {
            ORDERS: self.order,
            INVENTORY: self.stock_count,
            SURVEY: self.answers,
        }[feed]
        columns = list(feed.columns)
        columns = self.pick(
            [columns],
            [columns[::-1], columns[1:], [*columns, "note", "", columns[0]]],
            0.4,
        )
        lines = [
            self.csv_line(
                [self.pick([name], [f" {name.upper()} "]) for name in columns]
            )
        ]
        for _ in range(self.random.choice([0, 1, 2, 12])):
            line = self.csv_line(list(map(make_record().get, columns)))
            lines.append(
                self.pick([line], ["", "  ", line[:30], f"{line},x", f'{line},"open'])
            )
        line_ending = self.random.choice(["\n", "\r\n"])
        content = self.random.choice(["", "\ufeff", " \n"]) + line_ending.join(lines)
        return {
            "file_id": file_id,
            "feed": self.pick([feed.name], ["returns"], 0.05),
            "file_name": self.pick(
                [f"file_{index}.csv" for index in range(30)], ["a b/ü.csv"]
            ),
            "arrived_at": self.instant(timedelta(1), 3),
            "content": self.pick(
                [content, content + line_ending], ["", "\ufeff", "\n \n"], 0.08
            ),
        }

    def csv_line(self, values):
        def format_field(value):
            text = " ".join((value or "").splitlines())
            needs_quotes = (
                any(char in text for char in ',"') or self.random.random() < 0.1
            )
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        return ",".join(map(format_field, values))

    def with_copies(self, rows):
        """Add duplicates, repeating one row to about a quarter of the table to create skew."""
        hot_row = next(row for row in rows if None not in row.values())
        rows_with_duplicates = (
            rows + self.random.sample(rows, 20) + [hot_row] * (len(rows) // 3)
        )
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates


def write_edge_case_tables(output_dir):
    generator = _EdgeCaseDataGenerator()
    sequence_numbers = generator.random.sample(range(-70, 1500), 1200) + [2**40]
    tables = {
        "supply_orders_raw": generator.with_copies(
            [generator.order() for _ in range(3000)]
        ),
        "supply_order_updates": generator.with_copies(
            [generator.update(n) for n in range(300)]
        ),
        "inventory_raw": generator.with_copies(
            [generator.stock_count() for _ in range(700)]
        ),
        "survey_responses": [generator.response(n) for n in range(3000)],
        "survey_next_wave": [generator.response(n) for n in range(3000, 3300)],
        "cart_events": generator.with_copies(
            [generator.message(n) for n in sequence_numbers]
        ),
        "landing_files": [generator.delivery(n) for n in range(150)],
    }
    tables["survey_next_wave"][0]["purchase_frequency"] = "A label that is new"
    resubmissions = [(5000 + n, tables["survey_responses"][n % 20]) for n in range(50)]
    tables["survey_responses"] += [
        {**row, "response_id": new_id} for new_id, row in resubmissions
    ]
    tables["cart_deliveries"] = [
        generator.arrival(*pair) for pair in enumerate(tables["cart_events"])
    ]
    for table_name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{table_name}.parquet")
