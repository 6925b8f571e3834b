"""Preparation of text corpora for language-model training.

Each module holds one operator on tables of documents, pages or conversations;
``queries`` applies them to the tables in a folder.  Nothing outside this
package imports it.
"""
