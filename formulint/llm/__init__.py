"""Prepare a text corpus for language model training.

Each operator is a module of DataFrame transformations, and ``queries`` applies them to the tables
in a data directory. Nothing else in the library depends on this package.

Unless an operator documents otherwise, null text is treated as empty, empty input produces empty
output, and extra columns do not affect the result, regardless of their names.
"""

from formulint.runtime import register_module_by_value

register_module_by_value(__name__)
