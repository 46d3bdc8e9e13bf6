"""Column expressions for text, dates, money and probability; all run inside the JVM."""
