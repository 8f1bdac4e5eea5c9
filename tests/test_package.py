"""Package-wide static checks."""

import builtins
import dis
import importlib
import pkgutil
from collections.abc import Iterator
from types import CodeType

import loadbay


def iter_global_names(code: CodeType) -> Iterator[str]:
    yield from (
        instruction.argval
        for instruction in dis.get_instructions(code)
        if instruction.opname == "LOAD_GLOBAL"
    )
    for constant in code.co_consts:
        if isinstance(constant, CodeType):
            yield from iter_global_names(constant)


def test_no_function_references_undefined_globals():
    undefined_names = []
    for module_info in pkgutil.walk_packages(loadbay.__path__, "loadbay."):
        module = importlib.import_module(module_info.name)
        referenced_names = set(
            iter_global_names(module.__loader__.get_code(module_info.name))
        )
        undefined_names += [
            f"{module_info.name}.{name}"
            for name in referenced_names - vars(module).keys() - vars(builtins).keys()
        ]
    assert undefined_names == []
