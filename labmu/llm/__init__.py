"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame -> DataFrame functions;
``labmu.llm.jobs`` applies them to the tables of a data folder.
"""
