"""Preparing text corpora for language-model training: language ID, exact and near
duplicates, source mixing, tokenization, token files, toxicity scores, chat formatting
and exact vector search. Every operator takes DataFrames and returns DataFrames;
``tillroll.llm.jobs`` applies each to the tables of a data folder."""
