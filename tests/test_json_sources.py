"""Compare the JSON decoders with Python's JSON parser. The corrupt inputs are synthetic."""

import json
import random

from shopstream.plans import items as item_plans
from shopstream.plans import sql_parts as sql
from shopstream.plans.statistics import retired_item_views
from shopstream.schemas import TEXT_FILES
from shopstream.sources.item_files import find_corrupt_item_exports, parse_item_exports
from shopstream.sources.messages import decode_messages
from tests.compare import sql_rows
from tests.tables import make_df, sort_rows, collect_sorted_rows, read_table_rows

OBJECTS = [
    '{"item_id": 7, "title": "a }{ \\" b  ", "description": "c\\\\", "category": "2 "}',
    '{"item_id": "12", "ip": "a", "device_type": "t\\u00e9l", "more": [{"ip": "b"}, {}, [1.5e3, true]]}',
    '{"ip": "first", "ip": "last", "title": {"a": 1, "a": 2}, "item_id": -9223372036854775808}',
    '{"item_id": 9223372036854775808, "title": null, "ip": 3, "_seal": "1", "_unreadable": "x"}',
    '{"item_id": 1.0, "_seal": {"ip": [{}]}}',
    "{}",
]


def refuse(constant):
    raise ValueError(constant)


DECODER = json.JSONDecoder(parse_constant=refuse)


def parse_leading_objects(text):
    """Return the leading valid JSON objects and whether any unparsed content remains."""
    objects = []
    while text := text.lstrip(" \t\r\n"):
        try:
            value, end = DECODER.raw_decode(text)
        except ValueError:
            break
        if not isinstance(value, dict):
            break
        objects.append(value)
        text = text[end:]
    return objects, bool(text)


def string(value, trailing_chars=""):
    return value.rstrip(trailing_chars) if isinstance(value, str) else None


def parse_exported_items(files):
    return [
        (
            file_name,
            position,
            (
                item["item_id"]
                if type(item.get("item_id")) is int
                and -(2**63) <= item["item_id"] < 2**63
                else None
            ),
            string(item.get("title"), " "),
            string(item.get("description")),
            string(item.get("category"), " "),
        )
        for file_name, text in files
        for position, item in enumerate(parse_leading_objects(text)[0], 1)
    ]


def generate_corrupted_json(count, max_objects):
    rng = random.Random(5)
    for _ in range(count):
        text = rng.choice(["", " ", "\r\n"]).join(
            rng.choices(OBJECTS, k=rng.randint(1, max_objects))
        )
        for _ in range(rng.randint(0, 2)):
            offset = rng.choice([rng.randint(0, len(text)), len(text)])
            inserted_text = rng.choice(["", *"{}[]\",:\\'\n\t\f\0 0x", "NaN"])
            num_deleted = rng.choice([0, 0, 1, 999])
            text = text[:offset] + inserted_text + text[offset + num_deleted :]
        yield text


def test_exports_are_parsed_up_to_first_corrupt_record(spark):
    files = [
        (f"file {i}", text) for i, text in enumerate(generate_corrupted_json(5_000, 4))
    ]
    files_df = make_df(spark, files, TEXT_FILES)
    assert collect_sorted_rows(parse_item_exports(files_df)) == sort_rows(
        parse_exported_items(files)
    )

    parsed_files = {name: parse_leading_objects(text) for name, text in files}
    corrupt_files = [
        (name, len(objects))
        for name, (objects, has_unparsed) in parsed_files.items()
        if has_unparsed
    ]
    assert collect_sorted_rows(find_corrupt_item_exports(files_df)) == sort_rows(
        corrupt_files
    )


def test_large_exports_and_long_strings_are_not_truncated(spark):
    text = (
        json.dumps({"item_id": 1, "description": '\\"}{' * 100_000})
        + '{"item_id": 2}' * 30_000
    )
    assert collect_sorted_rows(
        parse_item_exports(make_df(spark, [("big", text)], TEXT_FILES))
    ) == parse_exported_items([("big", text)])


def test_message_payload_must_be_single_json_object(spark):
    messages = list(enumerate(generate_corrupted_json(5_000, 2)))
    expected = []
    for message_id, payload in messages:
        objects, has_unparsed = parse_leading_objects(payload)
        body = objects[0] if len(objects) == 1 and not has_unparsed else None
        decoded = (
            (string(body.get("ip")), string(body.get("device_type")), "bad_ts")
            if body is not None
            else None
        )
        expected.append((message_id, *(decoded or (None, None, "bad_json"))))
    decoded = decode_messages(
        make_df(spark, messages, "message_id bigint, payload string")
    )
    assert (
        collect_sorted_rows(decoded.select("message_id", "ip", "device_type", "status"))
        == expected
    )


def read_export_files(data_dir):
    return [
        (row["file_name"], row["file_text"])
        for row in read_table_rows(data_dir, "item_export_files")
    ]


def test_read_item_export(spark, medium_shop, odd_shop):
    for data_dir in (medium_shop, odd_shop):
        assert collect_sorted_rows(
            item_plans.read_item_export(spark, data_dir)
        ) == sort_rows(parse_exported_items(read_export_files(data_dir)))


def read_exported_items_by_id(data_dir):
    return {
        row[2]: row[3:]
        for row in sort_rows(parse_exported_items(read_export_files(data_dir)))
        if row[2] is not None
    }


def test_retired_item_views(spark, medium_shop, odd_shop):
    retired_views_sql = f"""
    WITH {sql.CLEAN_VIEWS}
    SELECT item, count(*) FROM clean WHERE item NOT IN (SELECT item_id FROM item_catalog) GROUP BY item
    """
    for data_dir in (medium_shop, odd_shop):
        item_details = {
            item_id: (title, category)
            for item_id, (title, _, category) in read_exported_items_by_id(
                data_dir
            ).items()
        }
        expected = [
            (item_id, *item_details.get(item_id, (None, None)), count)
            for item_id, count in sql_rows(retired_views_sql, data_dir)
        ]
        assert (
            collect_sorted_rows(retired_item_views(spark, data_dir))
            == sort_rows(expected)
            != []
        )


def test_sync_item_copy(spark, medium_shop, odd_shop):
    for data_dir in (medium_shop, odd_shop):
        target = read_exported_items_by_id(data_dir)
        source = {
            row["item_id"]: (
                row["title"].rstrip(" "),
                row["description"],
                row["category"].rstrip(" "),
            )
            for row in read_table_rows(data_dir, "item_catalog")
        }
        expected = [
            (key, "insert", *source[key], None) for key in source.keys() - target.keys()
        ]
        expected += [
            (key, "delete", None, None, None, target[key][2])
            for key in target.keys() - source.keys()
        ]
        expected += [
            (key, "update", *source[key], target[key][2])
            for key in target.keys() & source.keys()
            if target[key] != source[key]
        ]
        assert collect_sorted_rows(
            item_plans.sync_item_copy(spark, data_dir)
        ) == sort_rows(expected)
