"""Preparation of text corpora for language-model training: scans, filters, de-duplication, tokens.

Nothing else in the library imports this subpackage.  Every operator takes a
DataFrame and names its columns by argument; columns it is not told about are
ignored, whatever their names, and a null text counts as an empty one.
"""
