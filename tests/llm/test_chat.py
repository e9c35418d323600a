"""Test the chat template compiler and conversation round trips. All turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martworks.llm.chat import (
    INSTRUCT,
    audit_instruct,
    format_conversations,
    parse_instruct_turns,
    unescape,
)
from martworks.llm.chat_template import (
    Constant,
    Loop,
    Template,
    TemplateError,
    Variable,
    Write,
)
from tests.compare import assert_rows
from tests.llm.builders import make_df

TURN_SCHEMA = (
    "conv_id long, turn long, role string, text string, key string, position string"
)
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        [*INSTRUCT.control_strings, *"\\<[/s> \n\U0001f600", "INST]", "{{ eos }}"]
    )
).map("".join)


def _wrap_in_message_loop(body: str) -> str:
    return "{% for message in messages %}" + body + "{% endfor %}"


@settings(database=None, derandomize=True, deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        )
    )
)
def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(turns):
    text, spans = INSTRUCT.compile().render(turns)
    assert list(parse_instruct_turns(text)) == turns
    span_texts = [text[start:end] for start, end in spans]
    assert list(map(unescape, span_texts)) == [
        content for role, content in turns if role == "assistant"
    ]
    assert not any(
        control in content
        for content in span_texts
        for control in INSTRUCT.control_strings
    )


def test_folds_constants_and_eliminates_dead_branches():
    source = "a{{ bos | upper ~ (1 + 2) }}{# note #}{% if not brief %}{{ unknown }}{% endif %}b"
    template = Template(
        source + _wrap_in_message_loop("{{ message.text }}"),
        {"bos": "<s>", "brief": True},
    )
    assert template.tree == [
        Write(Constant("a<S>3b")),
        Loop([Write(Variable("message.text"))]),
    ]


def test_supports_conditionals_loop_variables_and_whitespace_control():
    body = """
        {%- if loop.first and message.role in ('system', 'tool') %}[{{ message.text | trim }}]
        {%- elif loop.index % 2 == 0 %}{% if loop.last %}!{% else %}even{% endif %}
        {%- elif message.text | length > 1 %}{% generation %}{{ '}}\\n' }}{% endgeneration %}
        {%- else %}{{ loop.index0 }}/{{ loop.length }}{% endif -%}
    """
    turns = [
        ("system", " s "),
        ("user", ""),
        ("user", "ab"),
        ("user", ""),
        ("user", ""),
        ("", ""),
    ]
    rendered = Template(f"<{_wrap_in_message_loop(body)}>").render(turns)
    assert rendered == ("<[s]even}}\neven4/6!>", [(8, 11)])


@pytest.mark.parametrize(
    "source",
    [
        "no loop",
        _wrap_in_message_loop("") * 2,
        _wrap_in_message_loop(_wrap_in_message_loop("")),
        "{{ message.text }}" + _wrap_in_message_loop(""),
        *map(
            _wrap_in_message_loop,
            [
                "{{ message.__class__ }}",
                "{{ open('file') }}",
                "{{ message.text | eval }}",
                "{{ 'a' * 9 }}",
                "{{ '%999999d' % 1 }}",
                "{{ 1 + }}",
                "{{ }}",
                "{{ 1",
                "{% if true %}",
                "{% else %}",
                "{% if true %}{% else %}{% else %}{% endif %}",
                "{% include 'file' %}",
            ],
        ),
    ],
)
def test_rejects_malformed_and_unsafe_templates(source):
    with pytest.raises(TemplateError):
        Template(source)


def test_conversations_round_trip_after_sorting_and_splitting(spark):
    long_conversation = [
        (["user", "assistant"][n % 2], f"</s>turn {n}") for n in range(50)
    ]
    tied_turns = [
        ("user", "x" * 40 + "a"),
        ("user", "x" * 40 + "b"),
        ("user", "x" * 40 + "b"),
    ]
    expected = {
        1: long_conversation,
        2: [
            ("", "no role"),
            *tied_turns,
            ("assistant", ""),
            ("assistant", "é" * 300_000),
        ],
        None: [("user", "no id")],
    }
    rows = [
        *((1, 3 * i, *turn) for i, turn in enumerate(long_conversation)),
        *((2, 1, *turn) for turn in reversed(tied_turns)),
        (2, None, "assistant", "é" * 300_000),
        (2, -5, None, "no role"),
        (2, 7, "assistant", None),
        (None, 0, "user", "no id"),
    ]
    formatted_df = format_conversations(
        make_df(spark, TURN_SCHEMA, rows), turns_per_part=4
    )
    parts = formatted_df.filter("conv_id = 1").orderBy("part").collect()
    assert [(part.part, part.parts) for part in parts] == [(n, 13) for n in range(13)]
    assert (
        "".join(part.text for part in parts)
        == INSTRUCT.compile().render(long_conversation)[0]
    )

    def make_audit_row(conv_id: int | None, turns: list[tuple]) -> tuple:
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        rendered_length = len(INSTRUCT.compile().render(turns)[0])
        return (
            conv_id,
            len(turns),
            digests[0],
            len(assistant_text),
            digests[1],
            rendered_length,
        )

    assert_rows(
        audit_instruct(formatted_df),
        [make_audit_row(*item) for item in expected.items()],
    )


def test_empty_input_returns_no_conversations(spark):
    assert audit_instruct(
        format_conversations(make_df(spark, TURN_SCHEMA, []))
    ).isEmpty()
