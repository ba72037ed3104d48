"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator as plain functions from DataFrame to DataFrame;
``jobs`` applies them to the tables of a folder.  Nothing outside this package
depends on it.
"""
