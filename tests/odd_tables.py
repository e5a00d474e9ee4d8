"""Small tables of edge-case rows. All text is synthetic and intentionally malformed."""

import csv
import io
import json
import random
from datetime import datetime, timedelta, timezone

from textlens.labels import ABSTRACT_COLUMNS

ARABIC_LETTERS = [chr(code) for code in range(0x621, 0x63B)] + [
    "\u0644",
    "\u0649",
    "\u064a",
]
AUTHORS = ["human", "human", "allam", "jais", "Jais", "llama"]
REFUSAL_TEXT = "sorry cannot write that abstract today"
WEEK_START = datetime(2025, 3, 1, tzinfo=timezone.utc)

# Covers a duplicate, a single letter, whitespace, SQL syntax and spellings altered by normalization.
STOP_WORDS = [
    "the",
    "the",
    "x",
    "",
    "two words",
    "of ",
    "it's",
    "\u0641\u064a",
    "\u0623\u0646",
    "\u0625\u0646",
    "\u0641\u0650\u064a",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x1c\xa0 \u3000",
    "\u200b\u200c",
    "NA",
    "the the the the the the",
    "aa bb cc dd",
    "aa aa aa aa aa",
    "The the of x y abcdef abcdefg caf\xe9 (42) \u0664\u0662 snake_case",
    "\naa\r\nbb\rcc\n\ndd ee\x85ff\n",
    ' "aa", \\bb\\ \'cc\' ""dd"" ee\x00ff\x1fgg\x7f ',
    "\u0643\u064e\u062a\u064e\u0628 \u0643\u0640\u0640\u062a\u0627\u0628 \u0623\u0646 \u0641\u064a "
    "\ufefb \ufef5\u0645 \u0639\u0644\u0649 \u0671\u0644\u0645 \u0628\u062d\u062b\u060c",
    "\ufeffaa\U0001f600bb \U0001d465cc dd\u5b57ee ff\tgg",
    "\u064b aa \u0640 bb \u064b cc dd ee \u0640",
    " ".join(f"w{index}" for index in range(9000)),
    "again and again\n" * 400,
]

EDGE_CASE_CSV_FILES = [
    "",
    "\ufeff",
    "\ufeffpaper_id,original_abstract",
    "title\r\nno text columns here\r\n",
    "original_abstract,paper_id\n\n\r\naa bb cc dd ee,7\n\nshort record\n",
    'paper_id,original_abstract\n1,"",surplus\n""\n,\n 2,NA\n3.0,\\\n-4,"""quoted"""',
    "paper_id,original_abstract\n9223372036854775808,too big\npending,\ufeffa\rb\r",
    '\ufeff"paper_id","Original_Abstract","jais_generated_abstract"\r\n5,x,"a,\r\n\r\nb\r"\r\n',
]

EDGE_CASE_MESSAGES = [
    None,
    b"",
    b"null",
    b"17",
    b"[]",
    b'[{"text": "aa bb cc dd ee", "label": 1}]',
    b"{}",
    b"\x8b\xc3\x28",
    b'{"text": "aa bb cc dd ee", "label": 1',
    b'{"text": "aa bb cc dd ee", "label":',
    b'{"label": 1, "text": "aa bb cc dd',
    b'{"text": "aa bb cc dd ee", "label": oops}',
    b'{"text": "aa bb cc dd ee", "label": [1, oops]}',
    b'{"label": 1, "text": "aa\n} bb"}',
    b'{"text": "aa bb cc dd ee", "label": "\\q}"}',
    b'{"Text": "aa bb cc dd ee", "LABEL": 1}',
    b'{"meta": {"text": "aa bb cc dd ee", "label": 1}}',
    b'{"text": "aa bb cc dd ee", "label": "1"}',
    b'{"label": 1.0, "text": "aa bb cc dd ee"}',
    b'{"label": {"is": 1}, "text": "aa bb cc dd ee"}',
    b'{"label": 2147483648, "text": "aa bb cc dd ee"}',
    b'{"text": "", "label": true}',
    b'{"text": 12345, "label": -7}',
    b'{"text": {"aa": ["bb", "cc"], "dd": "ee"}, "label": null}',
    b'{\n  "text": " aa bb\\ncc dd ee ",\n  "label": 0\n}',
]


class _TableGenerator:
    def __init__(self):
        self.random = random.Random(5)
        self.words = [self.word() for _ in range(80)]

    def word(self):
        return "".join(self.random.choices(ARABIC_LETTERS, k=self.random.randint(2, 9)))

    def text(self, is_human=False):
        """Return the refusal text with probability 1/3, else random words biased by author class."""
        if self.random.random() < 1 / 3:
            return REFUSAL_TEXT
        vocabulary = self.words[:55] if is_human else self.words[25:]
        words = self.random.choices(
            vocabulary + STOP_WORDS, k=self.random.randint(4, 45)
        )
        return "".join(word + self.random.choice("      \n") for word in words)

    def pick(self, *choices):
        return self.random.choice(choices)

    def texts(self, n_random):
        return EDGE_CASE_TEXTS + [
            self.text(self.pick(True, False)) for _ in range(n_random)
        ]

    def labeled_texts(self):
        rows = []
        for _ in range(240):
            author = self.pick(*AUTHORS)
            paper_id = self.pick(1, 1, None, *self.random.sample(range(2, 90), 3))
            source = self.pick("big", "big", "Big", " big", "")
            is_human = author == "human"
            rows.append(
                (paper_id, self.text(is_human), int(not is_human), author, source)
            )
        rows += [(None, text, 1, "allam", "odd") for text in EDGE_CASE_TEXTS]
        rows += [(3, REFUSAL_TEXT, label, "allam", "big") for label in (None, -1, 2)]
        rows += [(3, REFUSAL_TEXT, 1, None, None), (3, REFUSAL_TEXT, 0, "human", None)]
        rows += [(3, self.text(), 0, "llama", "mislabelled")]
        rows += [(n, f"{self.word()} " * (n + 5), 1, f"rare{n}", "") for n in range(8)]
        return [(doc_id, *row) for doc_id, row in enumerate(rows, -3)]

    def paper_abstracts(self):
        cells = self.texts(150)
        self.random.shuffle(cells)
        rows = [
            (
                self.pick(1, 2, start),
                self.pick("big", ' a,"b" '),
                *cells[start : start + 5],
            )
            for start in range(0, len(cells) - 4, 3)
        ]
        return [
            *rows,
            rows[0],
            (8, "", *[REFUSAL_TEXT] * 5),
            (9, "no texts", *[None] * 5),
        ]

    def csv_exports(self):
        buffer = io.StringIO()
        header = ("paper_id", "title", *reversed(ABSTRACT_COLUMNS))
        csv.writer(buffer).writerows([header, *self.paper_abstracts()])
        files = [*EDGE_CASE_CSV_FILES, buffer.getvalue()]
        return [
            (index, f"journal{index % 2}", text) for index, text in enumerate(files)
        ]

    def moment(self):
        boundary_offset = timedelta(microseconds=self.pick(0, 1))
        return (
            WEEK_START
            + timedelta(hours=self.pick(0, 1, 24, 72, 72, 160))
            - boundary_offset
        )

    def label(self):
        return self.pick(0, 1, 1, None, -1, 2)

    def incoming_texts(self):
        rows = [
            (
                self.pick("a", "a", "A", "", None),
                self.pick(self.moment(), None),
                text,
                self.label(),
            )
            for text in self.texts(70)
        ]
        rows.append(("unscored", WEEK_START, "too short", 1))
        return [(record_id, *row) for record_id, row in enumerate(rows)]

    def topic_messages(self):
        bodies = ({"text": text, "label": self.label()} for text in self.texts(30))
        values = [
            json.dumps(body, ensure_ascii=self.pick(True, False)).encode()
            for body in bodies
        ]
        topics = [
            self.pick("abstracts", "submissions", "sandbox", "Abstracts")
            for _ in values
        ]
        messages = [
            *zip(topics, values),
            *(("abstracts", value) for value in EDGE_CASE_MESSAGES),
        ]
        return [
            (
                offset,
                topic,
                self.pick(0, 0, 7),
                self.moment(),
                self.pick(b"a", None),
                value,
            )
            for offset, (topic, value) in enumerate(messages)
        ]

    def sink_predictions(self):
        def sample_probability_vector():
            return {
                "type": 1,
                "values": self.pick([0.25, 0.75], [1.0, 1e-300], [0.5], [], None),
            }

        rows = [
            (
                record_id,
                text or "",
                self.label(),
                self.pick(0.0, 1.0),
                sample_probability_vector(),
            )
            for record_id, text in enumerate(self.texts(20))
        ]
        return rows + rows[:3]

    def heldout_scores(self):
        def sample_score(label):
            epsilon = self.random.random() * 1e-12
            return self.pick(
                1.0, 1.0, 0.0, 0.5, 0.07, 0.29, epsilon, 1 - epsilon, (label + 1) / 3
            )

        labels = [self.pick(0, 1, 1) for _ in range(300)]
        splits = ("validation", "test")
        rows = [
            (
                doc_id,
                name,
                self.pick(*splits),
                label,
                self.pick(0.0, 1.0),
                sample_score(label),
            )
            for doc_id, label in enumerate(labels)
            for name in ("A", "b")
        ]
        return rows + [
            *((doc_id, "twin", *rest) for doc_id, name, *rest in rows if name == "A"),
            (1, "one label", "validation", 1, 0.0, 0.2),
            (1, "test only", "test", 0, 0.0, 0.1),
            (2, "test only", "test", 1, 1.0, 0.9),
        ]

    def detector_slots(self):
        return [
            (name, slot, self.random.random(), self.random.gauss(0, 0.4))
            for name in ("current", "previous")
            for slot in range(4099)
            if slot % 7
        ]


def build_edge_case_tables():
    """Return deterministic rows for every table, keyed by table name."""
    generator = _TableGenerator()
    return {
        "labeled_texts": generator.labeled_texts(),
        "paper_abstracts": generator.paper_abstracts(),
        "csv_exports": generator.csv_exports(),
        "incoming_texts": generator.incoming_texts(),
        "topic_messages": generator.topic_messages(),
        "sink_predictions": generator.sink_predictions(),
        "heldout_scores": generator.heldout_scores(),
        "stop_words": [(word,) for word in STOP_WORDS],
        "saved_detectors": [("current", -0.5), ("previous", 0.25)],
        "detector_slots": generator.detector_slots(),
    }
