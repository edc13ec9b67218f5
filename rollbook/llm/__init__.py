"""LLM training data preparation: filtering, deduplication, source mixing and tokenization.

The operators take and return DataFrames; ``jobs`` applies each to a directory of tables. All of
them handle input edge cases as described in ``corpus``. Nothing else in Rollbook imports this
package.
"""
