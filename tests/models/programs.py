import re
from collections import defaultdict, deque
from types import SimpleNamespace

from tests.models.common import split_lines, model


def is_variable(token):
    return bool(token) and token[0] not in "'+-0123456789"


def shortest_distances(edges, start):
    distances = {}
    queue = deque((node, 1) for node in edges.get(start, ()))
    while queue:
        node, distance = queue.popleft()
        if node not in distances:
            distances[node] = distance
            queue.extend((neighbor, distance + 1) for neighbor in edges.get(node, ()))
    return distances


class Program:
    """A source program parsed sequentially, using explicit stacks to track nested blocks."""

    def __init__(self, row):
        self.id = row.program_id
        self.requested = set(row.output_files or ())
        self.statements = dict(enumerate(self.read_statements(row.body), 1))
        job_start = next(
            (n for n, tokens in self.statements.items() if tokens[0] == "JOB"), None
        )
        self.job = {
            n: tokens
            for n, tokens in self.statements.items()
            if job_start and n >= job_start
        }
        self.procedures = dict(self.read_procedures())
        self.host = {
            n: name
            for name, (start, end) in self.procedures.items()
            for n in range(start, end + 1)
        }
        self.calls, self.setters = set(self.read_calls(job_start)), set(
            self.read_setters()
        )
        self.blocks = [
            *self.read_blocks("IF", {"ELSE", "ELSE-IF"}),
            *self.read_blocks("DO", set()),
        ]
        self.fields, self.reports = defaultdict(dict), {}
        self.read_fields()
        self.sources = defaultdict(set)
        self.callees = defaultdict(set)
        self.callers = defaultdict(set)
        for _, field, source in self.setters:
            self.sources[field] |= {source} - {None}
        for stmt_no, callee in (
            call for call in self.calls if call[1] in self.procedures
        ):
            self.callees[self.host.get(stmt_no)].add(callee)
            self.callers[callee] |= {self.host.get(stmt_no)} - {None}

    @staticmethod
    def read_statements(body):
        statement = ""
        for code in (line[:71].strip() for line in split_lines(body)):
            if code and not code.startswith("*"):
                statement += " " * statement.endswith("+") + code
                if not statement.endswith("+") and statement.count("'") % 2 == 0:
                    parts = re.split("('[^']*')", statement)
                    yield [
                        token
                        for part in parts
                        for token in ([part] if part.startswith("'") else part.split())
                    ]
                    statement = ""

    def read_procedures(self):
        current_proc = None
        for stmt_no, tokens in self.job.items():
            if {"PROC", "PROC."} & set(tokens):
                current_proc = tokens[0].split(".")[0], stmt_no
            elif current_proc and {"END-PROC", "END-PROC."} & set(tokens):
                yield current_proc[0], (current_proc[1], stmt_no)
                current_proc = None

    def read_calls(self, job_start):
        for stmt_no, tokens in self.job.items():
            if tokens[0] in ("PERFORM", "PRINT"):
                yield from ((stmt_no, token) for token in tokens[1:2])
            if stmt_no == job_start:
                yield from (
                    (stmt_no, callee)
                    for token, callee in zip(tokens, tokens[1:])
                    if token in ("START", "FINISH")
                )

    def read_setters(self):
        for stmt_no, tokens in self.job.items():
            source, targets = "", []
            if "CALL" in tokens and "USING" in tokens:
                targets = [
                    token.removesuffix(",")
                    for token in tokens[tokens.index("USING") + 1 :]
                ]
            elif not {"IF", "ELSE-IF", "DO"} & set(tokens):
                source = [*tokens, "", ""][2 if "=" in tokens else 1]
                for left, token, right in zip(["", *tokens], tokens, [*tokens[1:], ""]):
                    targets += (
                        [left]
                        if token == "="
                        else [right] if token == "TO" and left != "GO" else []
                    )
            yield from (
                (stmt_no, name, source if is_variable(source) else None)
                for name in targets
                if is_variable(name)
            )

    def read_blocks(self, kind, branch_keywords):
        blocks, stack = [], []
        for stmt_no, tokens in self.job.items():
            if kind in tokens:
                stack.append(
                    SimpleNamespace(
                        kind=kind,
                        open=stmt_no,
                        close=None,
                        branches=[],
                        depth=len(stack) + 1,
                    )
                )
                blocks.append(stack[-1])
            elif branch_keywords & set(tokens):
                for block in stack[-1:]:
                    block.branches.append(stmt_no)
            else:
                for _ in range(min(tokens.count(f"END-{kind}"), len(stack))):
                    stack.pop().close = stmt_no
        return blocks

    def read_fields(self):
        owner = None
        for tokens in (
            tokens
            for stmt_no, tokens in self.statements.items()
            if stmt_no not in self.job
        ):
            second_token = [*tokens, None][1]
            owner = (
                second_token
                if tokens[0] == "FILE"
                else "WORKING" if second_token == "W" else owner
            )
            if owner and tokens[0] != "FILE":
                self.fields[owner][tokens[0]] = None
        owner = None
        for tokens in self.job.values():
            if tokens[0] == "REPORT" and "PRINTER" in tokens:
                owner = [*tokens, None][tokens.index("PRINTER") + 1]
                self.reports[owner] = tokens[1]
            elif {"PROC", "PROC."} & set(tokens):
                owner = None
            elif owner and tokens[0] in ("TITLE", "LINE"):
                for name in filter(
                    is_variable, (token.replace(",", "") for token in tokens[2:])
                ):
                    self.fields[owner][name] = None

    def outputs(self):
        return [
            (owner, field)
            for owner in self.requested & self.fields.keys()
            for field in self.fields[owner]
        ]

    def widen(self, seed_stmts):
        enclosing_procs = {
            self.host[stmt_no] for stmt_no in seed_stmts if stmt_no in self.host
        }
        callers = {
            caller
            for proc in enclosing_procs
            for caller in shortest_distances(self.callers, proc)
        }
        selected = set(seed_stmts) | {
            stmt_no
            for stmt_no, callee in self.calls
            if callee in enclosing_procs | callers
        }
        selected |= {
            stmt_no for caller in callers for stmt_no in self.procedures[caller]
        }
        block_bounds = [
            [block.open, *block.branches, *filter(None, [block.close])]
            for block in self.blocks
        ]
        selected |= {
            n
            for bounds in block_bounds
            if any(bounds[0] <= i <= bounds[-1] for i in selected)
            for n in bounds
        }
        return [(stmt_no, " ".join(self.statements[stmt_no])) for stmt_no in selected]


def programs(tables):
    return map(Program, tables.source_programs)


@model
def program_statements(tables):
    for prog in programs(tables):
        for stmt_no, tokens in prog.statements.items():
            yield prog.id, stmt_no, " ".join(tokens), len(tokens), sum(
                map(is_variable, tokens)
            ), stmt_no in prog.job


@model
def program_fields(tables):
    for prog in programs(tables):
        for owner, fields in prog.fields.items():
            yield from (
                (prog.id, owner, field, pos, prog.reports.get(owner))
                for pos, field in enumerate(fields, 1)
            )


@model
def program_blocks(tables):
    for prog in programs(tables):
        for block in prog.blocks:
            assignment_count = block.close and len(
                {n for n, *_ in prog.setters if block.open <= n <= block.close}
            )
            yield prog.id, block.kind, block.open, block.close, block.branches, block.depth, assignment_count


@model
def procedure_calls(tables):
    for prog in programs(tables):
        for stmt_no, callee in prog.calls:
            yield prog.id, stmt_no, callee, prog.host.get(
                stmt_no
            ), *prog.procedures.get(callee, (None, None))


@model
def field_setters(tables):
    return [(prog.id, *setter) for prog in programs(tables) for setter in prog.setters]


@model
def field_dependency_closure(tables):
    for prog in programs(tables):
        yield from (
            (prog.id, field, *dep)
            for field in prog.sources
            for dep in shortest_distances(prog.sources, field).items()
        )


@model
def procedure_call_closure(tables):
    for prog in programs(tables):
        depths = shortest_distances(prog.callees, None)
        for name in prog.procedures:
            reachable = shortest_distances(prog.callees, name)
            yield prog.id, name, len(shortest_distances(prog.callers, name)), len(
                reachable
            ), name in reachable, depths.get(name)


@model
def input_field_impact(tables):
    for prog in programs(tables):
        lineage = [
            (owner, shortest_distances(prog.sources, field) | {field: 0})
            for owner, field in prog.outputs()
        ]
        for owner in (
            prog.fields.keys() - prog.requested - prog.reports.keys() - {"WORKING"}
        ):
            for field in prog.fields[owner]:
                impacts = [
                    (distances[field], output)
                    for output, distances in lineage
                    if field in distances
                ]
                yield prog.id, owner, field, len(impacts), len(
                    {output for _, output in impacts}
                ), (min(impacts)[0] if impacts else None)


@model
def source_lineage(tables):
    for prog in programs(tables):
        for owner, field in prog.outputs():
            upstream_fields = {field, *shortest_distances(prog.sources, field)}
            statements = prog.widen(
                {
                    stmt_no
                    for stmt_no, name, _ in prog.setters
                    if name in upstream_fields
                }
            )
            yield from (
                (prog.id, owner, field, *statement)
                for statement in statements or [(0, None)]
            )


@model
def record_selection_logic(tables):
    for prog in programs(tables):
        filter_stmts = {
            n
            for n, tokens in prog.job.items()
            if ("GO", "TO", "JOB") in zip(tokens, tokens[1:], tokens[2:])
        }
        for owner in prog.requested & prog.fields.keys():
            report_stmts = {
                stmt_no
                for stmt_no, callee in prog.calls
                if callee == prog.reports.get(owner)
            }
            report_stmts |= {
                bound
                for n in report_stmts
                if n in prog.host
                for bound in prog.procedures[prog.host[n]]
            }
            for section, seed_stmts in (
                ("filter", filter_stmts),
                ("report", report_stmts),
            ):
                yield from (
                    (prog.id, owner, section, *statement)
                    for statement in prog.widen(seed_stmts)
                )
