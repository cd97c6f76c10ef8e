"""DataFrame-to-DataFrame operators, independent of where tables and files are stored."""
