"""Result tables with declared schemas."""
