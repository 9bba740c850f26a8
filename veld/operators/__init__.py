"""Generic DataFrame operators: de-duplication, schema gate, sessions, ordered chunks, row mappers."""
