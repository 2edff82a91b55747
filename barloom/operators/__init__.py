"""DataFrame operators over keyed series, independent of any specific table or file."""
