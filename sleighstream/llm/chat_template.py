"""Chat formatting with compiled templates.

A template is text with ``{{ expression }}`` and the tags ``{% for x in y %}``,
``{% if %} / {% elif %} / {% else %}`` and ``{% generation %}``, each closed by its
``end`` tag.  Expressions are names, dotted fields, strings, numbers, ``==``, ``!=``,
``and``, ``or``, ``not``, ``+`` and the filters given to the compiler; nothing else
can be reached from a template.  It is parsed into a tree, constant parts are folded,
and what is left becomes Python closures that write a conversation and note
which characters stand under ``generation``.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One turn: a start mark, the role, the text and an end mark; the assistant's texts are trained on.
TURNS = (
    "{% for turn in turns %}<|im_start|>{{ turn.role | name }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | text }}{% endgeneration %}"
    "{% else %}{{ turn.text | text }}{% endif %}<|im_end|>\n{% endfor %}"
)

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[.|()+]))")


def escape_text(text: str) -> str:
    """The text without any ``<|``; ``unescape`` gives it back."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def escape_name(text: str) -> str:
    """Like ``escape_text``, on one line."""
    return escape_text(text).replace("\n", "\\n")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.S)


class TemplateError(ValueError):
    """The template breaks the language's rules."""


class _Expression:
    """Parses one expression into a tree of ("constant", value), ("name", x), ("field", tree, x) and ("call", function, *trees)."""

    def __init__(self, source: str, filters: dict[str, Callable]):
        self.tokens, self.filters, at = [], filters, 0
        source = source.strip()
        while at < len(source):
            if not (m := _TOKEN.match(source, at)):
                raise TemplateError(f"can't read {source[at:]!r}")
            self.tokens.append(m[0].strip())
            at = m.end()

    def next(self, *wanted: str) -> str | None:
        if self.tokens and (not wanted or self.tokens[0] in wanted):
            return self.tokens.pop(0)
        return None

    def parse(self) -> tuple:
        tree = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r}")
        return tree

    def either(self) -> tuple:
        tree = self.both()
        while self.next("or"):
            tree = _call(lambda a, b: a or b, tree, self.both())
        return tree

    def both(self) -> tuple:
        tree = self.negated()
        while self.next("and"):
            tree = _call(lambda a, b: a and b, tree, self.negated())
        return tree

    def negated(self) -> tuple:
        return _call(lambda a: not a, self.negated()) if self.next("not") else self.compared()

    def compared(self) -> tuple:
        tree = self.added()
        if sign := self.next("==", "!="):
            tree = _call((lambda a, b: a == b) if sign == "==" else (lambda a, b: a != b), tree, self.added())
        return tree

    def added(self) -> tuple:
        tree = self.filtered()
        while self.next("+"):
            tree = _call(lambda a, b: a + b, tree, self.filtered())
        return tree

    def filtered(self) -> tuple:
        tree = self.value()
        while mark := self.next(".", "|"):
            name = self.next() or ""
            if mark == ".":
                tree = ("field", tree, name)
            elif name in self.filters:
                tree = _call(self.filters[name], tree)
            else:
                raise TemplateError(f"no filter {name!r}")
        return tree

    def value(self) -> tuple:
        token = self.next()
        if token == "(":
            tree = self.either()
            if not self.next(")"):
                raise TemplateError("missing )")
            return tree
        if token and token[0] == "'":
            return ("constant", re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], token[1:-1]))
        if token and token.isdigit():
            return ("constant", int(token))
        if token and token.isidentifier():
            return ("name", token)
        raise TemplateError(f"expected a value, found {token!r}")


def _call(function: Callable, *trees: tuple) -> tuple:
    """A call, or its result where all arguments are constant."""
    if all(tree[0] == "constant" for tree in trees):
        return ("constant", function(*(tree[1] for tree in trees)))
    return ("call", function, *trees)


def _reader(tree: tuple) -> Callable[[dict], object]:
    """A closure that gives the expression's value from the names in scope."""
    kind = tree[0]
    if kind == "constant":
        return lambda scope, value=tree[1]: value
    if kind == "name":
        return lambda scope, name=tree[1]: scope[name]
    if kind == "field":
        return lambda scope, of=_reader(tree[1]), name=tree[2]: of(scope)[name]
    arguments = [_reader(x) for x in tree[2:]]
    if len(arguments) == 1:
        return lambda scope, f=tree[1], a=arguments[0]: f(a(scope))
    return lambda scope, f=tree[1], a=arguments[0], b=arguments[1]: f(a(scope), b(scope))


class _Output:
    def __init__(self):
        self.parts, self.size, self.spans = [], 0, []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


class Template:
    """A compiled template; ``render`` returns the text and the spans under ``generation``."""

    def __init__(self, source: str, filters: dict[str, Callable] | None = None):
        self.filters = {"text": escape_text, "name": escape_name} if filters is None else filters
        self.parts = [p for p in _TAG.split(source) if p]
        tree, end = self._block()
        if end:
            raise TemplateError(f"unexpected {end!r}")
        self.run = _writer(tree)

    def _expression(self, source: str) -> tuple:
        return _Expression(source, self.filters).parse()

    def _block(self) -> tuple[list[tuple], str]:
        """The nodes up to a tag that none of them opens, and that tag."""
        nodes: list[tuple] = []
        while self.parts:
            part = self.parts.pop(0)
            if part[:2] == "{{":
                tree = self._expression(part[2:-2])
                node = ("text", str(tree[1])) if tree[0] == "constant" else ("value", tree)
            elif part[:2] == "{%":
                word, _, rest = part[2:-2].strip().partition(" ")
                if word == "for":
                    if not (m := re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.S)):
                        raise TemplateError(f"can't read {part!r}")
                    node = ("for", m[1], self._expression(m[2]), self._until("endfor"))
                elif word == "generation":
                    node = ("generation", self._until("endgeneration"))
                elif word == "if":
                    node = self._branches(rest)
                else:
                    return nodes, part[2:-2].strip()
            else:
                node = ("text", part)
            if node[0] == "text" and nodes and nodes[-1][0] == "text":
                nodes[-1] = ("text", nodes[-1][1] + node[1])
            else:
                nodes.append(node)
        return nodes, ""

    def _until(self, end: str) -> list[tuple]:
        nodes, found = self._block()
        if found != end:
            raise TemplateError(f"expected {end}, found {found!r}")
        return nodes

    def _branches(self, condition: str) -> tuple:
        test = self._expression(condition)
        nodes, end = self._block()
        word, _, rest = end.partition(" ")
        if word == "elif":
            other = [self._branches(rest)]
        elif word == "else":
            other = self._until("endif")
        elif word == "endif":
            other = []
        else:
            raise TemplateError(f"expected endif, found {end!r}")
        if test[0] == "constant":
            return ("nodes", nodes if test[1] else other)
        return ("if", test, nodes, other)

    def render(self, **names) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        self.run(names, out)
        return "".join(out.parts), out.spans


def _writer(nodes: list[tuple]) -> Callable[[dict, _Output], None]:
    """A closure that writes the nodes one after the other."""
    steps = [_step(node) for node in nodes]

    def run(scope: dict, out: _Output) -> None:
        for step in steps:
            step(scope, out)

    return steps[0] if len(steps) == 1 else run


def _step(node: tuple) -> Callable[[dict, _Output], None]:
    if node[0] == "text":
        return lambda scope, out, text=node[1]: out.write(text)
    if node[0] == "value":
        return lambda scope, out, read=_reader(node[1]): out.write(str(read(scope)))
    if node[0] == "nodes":
        return _writer(node[1])
    if node[0] == "if":
        test, yes, no = _reader(node[1]), _writer(node[2]), _writer(node[3])
        return lambda scope, out: (yes if test(scope) else no)(scope, out)
    if node[0] == "for":
        name, items, body = node[1], _reader(node[2]), _writer(node[3])

        def loop(scope: dict, out: _Output) -> None:
            for item in items(scope):
                body(scope | {name: item}, out)

        return loop
    body = _writer(node[1])

    def generation(scope: dict, out: _Output) -> None:
        start = out.size
        body(scope, out)
        out.spans.append((start, out.size))

    return generation


FORMATTED = "struct<formatted: string, loss_spans: array<struct<start: int, end: int>>>"


def format_conversations(rows: DataFrame, template: str = TURNS) -> DataFrame:
    """(conv_id, formatted, loss_spans) for each conversation in (conv_id, turn, role, text).

    Turns are written in the order of ``turn``, equal ones by role and text;
    rows without a turn number come first.  NULL roles and texts count as empty,
    and rows without a ``conv_id`` form one conversation.  Spans count
    characters (code points) of ``formatted``.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.select("conv_id", turn.alias("row")).groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))

    def write(conversations: pa.Array) -> pa.Array:
        render = Template(template).render
        done = [render(turns=turns) for turns in conversations.to_pylist()]
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays(
            [pa.array([text for text, _ in done], pa.string()), pa.array([[{"start": a, "end": b} for a, b in s] for _, s in done], spans)],
            ["formatted", "loss_spans"],
        )

    return whole.withColumn("_out", F.arrow_udf(write, FORMATTED)("turns")).select("conv_id", "_out.formatted", "_out.loss_spans")


_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that ``TURNS`` wrote."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]
