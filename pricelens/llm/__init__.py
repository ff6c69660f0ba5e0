"""Preparing text for language-model training: filters, copies, mixing, tokens, search.

Each module holds one operation on DataFrames; `queries` applies them to a
folder of tables with production settings.
"""
