"""Operators that prepare a text corpus for training a language model.

Each takes and returns DataFrames; `queries` applies them to the stored tables. Nothing outside this
package depends on it.
"""
