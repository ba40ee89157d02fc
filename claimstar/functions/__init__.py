"""Column expressions for money, dates, text and the claim rules. All run inside the JVM."""
