"""Operators for preparing language-model training text at corpus scale.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies them to the tables of a data folder.
"""
