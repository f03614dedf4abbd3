"""Preparing text corpora for language-model training: cleaning, de-duplication, mixing, tokenising and scoring.

Every operator takes a DataFrame of documents and the names of its id and
text columns, looks at no other column, and reads a null text as empty.
"""
