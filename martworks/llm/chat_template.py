"""Chat template compiler: parse to an AST, fold constants, and compile to Python closures.

    <s>{% for message in messages %}
      {%- if message.role == 'assistant' %}
        {%- generation %}{{ message.text | escape }}{% endgeneration %}{{ eos }}
      {%- else %}{{ message.role | upper }}: {{ message.text | escape }}{% endif %}
    {%- endfor %}

A template must have exactly one loop over `messages`, at the top level. Inside it, `message` has
`role` and `text`, and `loop` has `index`, `index0`, `first`, `last` and `length`. The output of a
`generation` block is recorded as a loss span. `{# #}` is a comment, and a `-` strips the whitespace
on that side of its tag.

Templates cannot run arbitrary Python: names and fields are validated at compile time, and only
registered operators and filters can be called.
"""

import ast
import operator
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

FILTERS = {"trim": str.strip, "upper": str.upper, "lower": str.lower, "length": len}
# Binary operators, from lowest to highest precedence.
OPERATORS = (
    {"or": lambda a, b: a or b},
    {"and": lambda a, b: a and b},
    {
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        ">": operator.gt,
        "in": lambda a, b: a in b,
    },
    {"+": operator.add, "-": operator.sub, "~": lambda a, b: f"{a}{b}"},
    {"%": lambda a, b: operator.index(a) % b},
)
_COMPARISON_PRECEDENCE = 2
LOOP_VARIABLES = frozenset(
    {"message.role", "message.text"}
    | {f"loop.{name}" for name in ("index", "index0", "first", "last", "length")}
)

_STRING = r"""'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*\""""
_TAG = re.compile(
    rf"""\{{#.*?#\}}|\{{([{{%])(-?)((?:{_STRING}|[^'"])*?)(-?)([}}%])\}}""", re.DOTALL
)
_TOKEN = re.compile(rf"{_STRING}|[\w.]+|[=!]=|\S")

Scope = Mapping[str, Any]


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported construct."""


class Constant(NamedTuple):
    value: Any


class Variable(NamedTuple):
    name: str


class Apply(NamedTuple):
    function: Callable
    operands: tuple["Expression", ...]


class Write(NamedTuple):
    value: "Expression"


class Branch(NamedTuple):
    condition: "Expression"
    then: list["Statement"]
    otherwise: list["Statement"]


class Generation(NamedTuple):
    body: list["Statement"]


class Loop(NamedTuple):
    body: list["Statement"]


Expression = Constant | Variable | Apply
Statement = Write | Branch | Generation | Loop


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the code point spans written by generation blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)


RenderStep = Callable[[Scope, RenderBuffer], None]


class Template:
    """A compiled template. `constants` defines extra names, and `filters` adds custom filters."""

    def __init__(
        self, source: str, constants: Scope | None = None, filters: Scope | None = None
    ):
        self.tree = fold_constants(
            parse(source, {**FILTERS, **(filters or {})}), constants or {}
        )
        loop_indices = [i for i, node in enumerate(self.tree) if isinstance(node, Loop)]
        if len(loop_indices) != 1:
            raise TemplateError(
                "A template needs exactly one loop, outside any other block"
            )
        self._opening = _block(self.tree[: loop_indices[0]], frozenset())
        self._turn = _block(self.tree[loop_indices[0]].body, LOOP_VARIABLES)
        self._closing = _block(self.tree[loop_indices[0] + 1 :], frozenset())

    def render(
        self,
        turns: Sequence[tuple[str, str]],
        offset: int = 0,
        total: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) pairs and return the text with its generation spans.

        `turns` may be a slice, starting at `offset`, of a conversation with `total` turns.
        Concatenating the rendered slices gives the same text as rendering the full conversation.
        """
        total = len(turns) if total is None else total
        out = RenderBuffer()
        if offset == 0:
            self._opening({}, out)
        for index, (role, text) in enumerate(turns, offset):
            scope = {
                "message.role": role,
                "message.text": text,
                "loop.index": index + 1,
                "loop.index0": index,
                "loop.first": index == 0,
                "loop.last": index == total - 1,
                "loop.length": total,
            }
            self._turn(scope, out)
        if offset + len(turns) == total:
            self._closing({}, out)
        return "".join(out.pieces), out.spans


def parse(source: str, filters: Scope) -> list[Statement]:
    tree: list[Statement] = []
    # Stack of open blocks, each as (tags that may continue or close it, its statement list).
    blocks: list[tuple[tuple[str, ...], list[Statement]]] = [((), tree)]
    position, strip_next = 0, False
    for tag in [*_TAG.finditer(source), None]:
        opener, strip_before, content, strip_after, closer = (
            tag.groups() if tag else [None] * 5
        )
        text = source[position : tag.start() if tag else None]
        if "{{" in text or "{%" in text or (opener == "%") != (closer == "%"):
            raise TemplateError(
                f"A tag after position {position} is not closed properly"
            )
        text = text.lstrip() if strip_next else text
        blocks[-1][1].append(Write(Constant(text.rstrip() if strip_before else text)))
        position = tag and tag.end()
        strip_next = strip_after
        if opener == "{":
            blocks[-1][1].append(
                Write(_Parser(_TOKEN.findall(content), filters).whole())
            )
        elif opener == "%":
            _parse_block_tag(_TOKEN.findall(content), blocks, filters)
    if len(blocks) > 1:
        raise TemplateError(f"{blocks[-1][0][-1]} is missing")
    return tree


def _parse_block_tag(tokens: list[str], blocks: list, filters: Scope) -> None:
    expected, body = blocks[-1]
    match tokens:
        case ["for", "message", "in", "messages"]:
            body.append(Loop([]))
            blocks.append((("endfor",), body[-1].body))
        case ["generation"]:
            body.append(Generation([]))
            blocks.append((("endgeneration",), body[-1].body))
        case ["if", *condition]:
            body.append(Branch(_Parser(condition, filters).whole(), [], []))
            blocks += [
                (("endif",), body[-1].otherwise),
                (("elif", "else", "endif"), body[-1].then),
            ]
        case ["elif", *condition] if "elif" in expected:
            blocks.pop()
            _parse_block_tag(["if", *condition], blocks, filters)
            del blocks[-3]
        case [keyword] if keyword in expected:
            del blocks[-2 if keyword == "endif" and "else" in expected else -1 :]
        case _:
            raise TemplateError(f"Unexpected tag {' '.join(tokens)!r}")


class _Parser:
    """Recursive descent parser for a single expression."""

    def __init__(self, tokens: list[str], filters: Scope):
        self._tokens = ["", *reversed(tokens)]
        self._filters = filters

    def whole(self) -> Expression:
        expression = self._binary(0)
        self._expect("")
        return expression

    def _accept(self, token: str) -> bool:
        return self._tokens[-1] == token and self._tokens.pop() == token

    def _expect(self, token: str) -> None:
        if not self._accept(token):
            raise TemplateError(
                f"Expected {token or 'the end'!r} but found {self._tokens[-1]!r}"
            )

    def _binary(self, level: int) -> Expression:
        if level == len(OPERATORS):
            return self._filtered()
        if level == _COMPARISON_PRECEDENCE and self._accept("not"):
            return Apply(operator.not_, (self._binary(level),))
        left = self._binary(level + 1)
        while self._tokens[-1] in OPERATORS[level]:
            left = Apply(
                OPERATORS[level][self._tokens.pop()], (left, self._binary(level + 1))
            )
        return left

    def _filtered(self) -> Expression:
        value = self._atom()
        while self._accept("|"):
            if (name := self._tokens.pop()) not in self._filters:
                raise TemplateError(f"Unknown filter {name!r}")
            value = Apply(self._filters[name], (value,))
        return value

    def _atom(self) -> Expression:
        token = self._tokens.pop()
        if token == "(":
            items = [self._binary(0)]
            while self._accept(","):
                items.append(self._binary(0))
            self._expect(")")
            return (
                items[0]
                if len(items) == 1
                else Apply(lambda *values: values, tuple(items))
            )
        if re.fullmatch(f"{_STRING}|0|[1-9][0-9]*", token):
            return Constant(ast.literal_eval(token))
        if token in ("true", "false"):
            return Constant(token == "true")
        if token[:1].isalpha():
            return Variable(token)
        raise TemplateError(f"Expected a value but found {token!r}")


def fold_constants(statements: list[Statement], constants: Scope) -> list[Statement]:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent literals."""
    folded: list[Statement] = []
    for statement in statements:
        for node in _fold_statement(statement, constants):
            match node, folded[-1:]:
                case Write(Constant("")), _:
                    pass
                case Write(Constant(value)), [Write(Constant(previous))]:
                    folded[-1] = Write(Constant(f"{previous}{value}"))
                case _:
                    folded.append(node)
    return folded


def _fold_statement(statement: Statement, constants: Scope) -> list[Statement]:
    match statement:
        case Write(value):
            return [Write(_fold_expression(value, constants))]
        case Branch(condition, then, otherwise):
            condition = _fold_expression(condition, constants)
            if isinstance(condition, Constant):
                return fold_constants(then if condition.value else otherwise, constants)
            return [
                Branch(
                    condition,
                    fold_constants(then, constants),
                    fold_constants(otherwise, constants),
                )
            ]
        case _:
            return [statement._replace(body=fold_constants(statement.body, constants))]


def _fold_expression(expression: Expression, constants: Scope) -> Expression:
    match expression:
        case Variable(name) if name in constants:
            return Constant(constants[name])
        case Apply(function, operands):
            operands = tuple(
                _fold_expression(operand, constants) for operand in operands
            )
            if not all(isinstance(operand, Constant) for operand in operands):
                return Apply(function, operands)
            try:
                return Constant(function(*(operand.value for operand in operands)))
            except (TypeError, ArithmeticError) as error:
                raise TemplateError(
                    f"A constant cannot be computed: {error}"
                ) from error
        case _:
            return expression


def _block(statements: list[Statement], allowed_names: frozenset[str]) -> RenderStep:
    steps = [_compile_statement(statement, allowed_names) for statement in statements]

    def render_block(scope: Scope, out: RenderBuffer) -> None:
        for step in steps:
            step(scope, out)

    return render_block


def _compile_statement(
    statement: Statement, allowed_names: frozenset[str]
) -> RenderStep:
    match statement:
        case Write(value):
            evaluate = _compile_expression(value, allowed_names)

            def write(scope: Scope, out: RenderBuffer) -> None:
                out.pieces.append(str(evaluate(scope)))
                out.length += len(out.pieces[-1])

            return write
        case Branch(condition, then, otherwise):
            predicate = _compile_expression(condition, allowed_names)
            then_step = _block(then, allowed_names)
            else_step = _block(otherwise, allowed_names)
            return lambda scope, out: (then_step if predicate(scope) else else_step)(
                scope, out
            )
        case Generation(body):
            render_body = _block(body, allowed_names)

            def render_generation(scope: Scope, out: RenderBuffer) -> None:
                start, span_index = out.length, len(out.spans)
                render_body(scope, out)
                out.spans[span_index:] = [(start, out.length)]

            return render_generation
        case _:
            raise TemplateError("A loop cannot stand inside another block")


def _compile_expression(
    expression: Expression, allowed_names: frozenset[str]
) -> Callable[[Scope], Any]:
    match expression:
        case Constant(value):
            return lambda scope: value
        case Apply(function, operands):
            arguments = [
                _compile_expression(operand, allowed_names) for operand in operands
            ]
            return lambda scope: function(*[argument(scope) for argument in arguments])
        case Variable(name) if name in allowed_names:
            return operator.itemgetter(name)
        case _:
            raise TemplateError(f"The name {expression.name!r} is not known here")
