"""Tests for parsing JSON experiment tags and decision text. The malformed inputs are synthetic."""

from cohortlift.plans.catalog.queries import decision_text_attributes
from cohortlift.plans.offers.queries import experiment_tags
from tests.builders import decision, offer, values

SIMPLE_TAGS_JSON = '{"Experiments": ["a"], "a": {"type": "holdout"}}'


def extract_experiment_tags(spark, sources, texts):
    """Map each input text to the (experiment, type) pairs parsed from it."""
    data_dir = sources(
        offer_snapshots=[
            offer(index, 0, treatmt_adnl_dtl=text) for index, text in enumerate(texts)
        ]
    )
    tags_by_text = {text: [] for text in texts}
    for index, name, exp_type in values(
        experiment_tags(spark, data_dir), "clnt_id", "experiment", "exp_type"
    ):
        tags_by_text[list(texts)[index]].append((name, exp_type))
    return tags_by_text


def test_only_json_strings_are_parsed_as_names_and_attributes(spark, sources):
    expected = {
        SIMPLE_TAGS_JSON: [("a", "holdout")],
        f" \n{SIMPLE_TAGS_JSON}\t": [("a", "holdout")],
        '{"Experiments": [1, true, null, ["x"], {"y": 1}, "1", "1"]}': [("1", None)],
        '{"Experiments": ["a", "b", "c"], "a": {"type": 5}, "b": {"type": ["x"]}, "c": {"type": "5"}}': [
            ("a", None),
            ("b", None),
            ("c", "5"),
        ],
        r'{"Experiments": ["a"], "a": "{\"type\": \"text\"}"}': [("a", None)],
        '{"Experiments": ["a"], "a": [{"type": "listed"}], "A": {"type": "other case"}}': [
            ("a", None)
        ],
        r'{"Experiments": ["v2.1 \"é\"\\"], "v2.1 \"é\"\\": {"type": "$1\n"}}': [
            ('v2.1 "é"\\', "$1\n")
        ],
        '{"Experiments": ["", "Experiments"], "": {"type": ""}}': [
            ("", ""),
            ("Experiments", None),
        ],
        '{"Experiments": ["a"], "a": {"type": "twice", "type": "twice"}, "x": 1, "x": 2}': [
            ("a", "twice")
        ],
        '{"note": "' + r"long \" " * 20000 + '", "Experiments": ["a"]}': [("a", None)],
    }
    assert extract_experiment_tags(spark, sources, expected) == expected


def test_malformed_json_or_missing_experiments_yields_no_tags(spark, sources):
    truncated = [
        SIMPLE_TAGS_JSON[:-1],
        SIMPLE_TAGS_JSON[:20],
        '{"Experiments": ["a"], "note": "' + r"cut \" " * 20000,
    ]
    trailing_content = [
        SIMPLE_TAGS_JSON + suffix
        for suffix in (
            "}",
            " and more",
            SIMPLE_TAGS_JSON,
            f",{SIMPLE_TAGS_JSON}",
            ',{"end":""}]',
        )
    ]
    nonstandard_json = [
        SIMPLE_TAGS_JSON.replace('"', "'"),
        SIMPLE_TAGS_JSON.replace("}}", "},}"),
        SIMPLE_TAGS_JSON.replace('"holdout"', "NaN"),
    ]
    missing_experiments = [
        f"[{SIMPLE_TAGS_JSON}]",
        r'{"Experiments": "[\"a\"]"}',
        '{"experiments": ["a"]}',
        '{"Experiments": []}',
    ]
    texts = [
        *truncated,
        *trailing_content,
        *nonstandard_json,
        *missing_experiments,
        "ask [the] desk",
        "",
        None,
    ]
    assert extract_experiment_tags(spark, sources, texts) == {
        text: [] for text in texts
    }


def test_decision_text_values_end_at_next_known_attribute_name(spark, sources):
    texts = [
        "intro Note: call at 9:30\nor App: later  App Ind:Y App Ind: N Risk_Band:",
        "Note:App Ind: inside xRisk_Band: too note: this",
        "Note",
        None,
    ]
    data_dir = sources(
        assignments=[decision(1, tactic_decisn_vrb_info=text) for text in texts * 2]
    )
    assert values(decision_text_attributes(spark, data_dir).drop("mne")) == [
        ("App Ind", "Y", 2),
        ("Note", "App Ind: inside xRisk_Band: too note: this", 2),
        ("Note", "call at 9:30\nor App: later", 2),
        ("Risk_Band", "", 2),
    ]
