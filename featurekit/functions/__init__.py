"""Column builders (``columns``, ``encodings``) and their DataFrame-level
forms (``frames``) for cleaning, typing, deriving and encoding columns."""
