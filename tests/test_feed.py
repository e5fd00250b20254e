"""Test that feed page parsing matches Python's strict JSON parser, even on corrupted input."""

import json
import random

from blotter.operators import feed
from blotter.schemas import FEED_PAGES
from tests.compare import assert_same_rows
from tests.rows import make_dataframe, make_page

# These page bodies and the tokens used to corrupt them are synthetic test data.
VALID_BODIES = [
    '[{"id":"a","arrest":true,"location":{"accuracy":"x"}},null,{"arrest":"Y","id":"b"}]',
    '[ {"location":[1,{"id":"c"}],"id":"d\\"e","arrest":false} , "{}", [{}], {} ]',
    '["\\u007b}",{"ID":"f","arrest":{"id":"g"},"id":"h","id":"i"}]',
    "[]",
]
FUZZ_TOKENS = [*"[]{}\",:\\ \n\t\f'/-.x0", "null", "NaN", "true", "],[", "\ufeff", ""]


def corrupt_body(body, rng):
    for _ in range(rng.randrange(3)):
        start = rng.randrange(len(body) + 1)
        end = start + rng.choice([0, 0, 1, 4, 99])
        body = body[:start] + rng.choice(FUZZ_TOKENS) + body[end:]
    return body


def elements_of(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def test_fuzzed_page_verdicts_and_records_match_strict_json_parser(spark):
    rng = random.Random(4)
    bodies = sorted({corrupt_body(rng.choice(VALID_BODIES), rng) for _ in range(8_000)})
    pages_df = make_dataframe(
        spark,
        [make_page(*id_and_body) for id_and_body in enumerate(bodies)],
        FEED_PAGES,
    )
    classified_pages = {
        row.page_id: row for row in feed.classify_pages(pages_df).collect()
    }
    parsed_records = {
        (row.page_id, row.record_index): row for row in feed.records(pages_df).collect()
    }

    for page_id, elements in enumerate(map(elements_of, bodies)):
        objects = {
            i: element
            for i, element in enumerate(elements or [])
            if isinstance(element, dict)
        }
        verdict = "malformed" if elements is None else "ok" if objects else "empty"
        assert (
            classified_pages[page_id].verdict,
            classified_pages[page_id].records,
        ) == (verdict, len(objects))
        for index, expected in objects.items():
            row = parsed_records.pop((page_id, index))
            assert row.arrest is (
                expected["arrest"] if isinstance(expected.get("arrest"), bool) else None
            )
            assert row.id == expected.get("id") or not isinstance(
                expected["id"], str | None
            )
    assert not parsed_records


def test_deeply_nested_body_is_classified_as_malformed(spark):
    pages_df = make_dataframe(spark, [make_page(1, "[" * 100_000)], FEED_PAGES)
    assert_same_rows(feed.classify_pages(pages_df).select("verdict"), [("malformed",)])


def test_numeric_literals_are_preserved_verbatim(spark):
    literals = [
        "123456789" * 3,
        "43.00",
        "11765432.5",
        "0.0005",
        "-0",
        "-0.0",
        "1e3",
        "2E-400",
    ]
    json_like_text = r"say \"a\": 1.50 \\"
    body = ",".join(
        f'{{"block":"{json_like_text}", "latitude" : {number}}}' for number in literals
    )
    records_df = feed.records(
        make_dataframe(spark, [make_page(1, f"[{body}]")], FEED_PAGES)
    )
    expected = [('say "a": 1.50 \\', number) for number in literals]
    assert_same_rows(records_df.select("block", "latitude"), expected)


def test_rejects_pages_with_malformed_numbers_and_accepts_large_pages(spark):
    # These JSON numbers are intentionally invalid.
    invalid_numbers = ["01.5", "1.", "-00", "1.5.2", "1e", ".5"]
    bodies = [f'[{{"id":1.5,"beat":{text}}}]' for text in invalid_numbers]
    bodies.append("[" + '{"id":"a"},' * 30_000 + '{"id":1.50}]')
    pages_df = make_dataframe(
        spark,
        [make_page(page_id, body) for page_id, body in enumerate(bodies)],
        FEED_PAGES,
    )
    assert_same_rows(
        feed.records(pages_df).groupBy("id").count(), [("a", 30_000), ("1.50", 1)]
    )
