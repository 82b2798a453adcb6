"""Names of people in running text: given names by gender and script, and patterns that find names.

A name is found by its given name, by two or more initials, or by what
stands before it: a title, a greeting, the label of a field, or the
closing words of a letter.  The latter also find names that no list has.
"""

from __future__ import annotations

import re
from itertools import groupby

# A surrogate comes from the list of the name it replaces.
GIVEN_NAMES = tuple(tuple(dict.fromkeys(names.split())) for names in (
    """Abigail Ada Adele Adriana Agnes Aisha Alejandra Alexandra Alice Alicia Alina Amanda Amelia Amina Amy Ana Andrea Angela
    Angelika Anita Anja Ann Anna Anne Annette Antonia Astrid Audrey Aurélie Ayesha Barbara Beatrice Beatriz Bernadette Bianca
    Birgit Brenda Brigitte Camille Carla Carmen Carol Carolina Caroline Catherine Cecilia Céline Chantal Charlotte Chiara Chloé
    Christina Christine Claire Clara Claudia Cristina Cynthia Daniela Deborah Denise Diana Dolores Donna Dorothy Edith Eileen
    Elena Eleanor Elisa Elisabeth Elizabeth Ella Ellen Elsa Emilia Emily Emma Erika Esther Eva Evelyn Fatima Fiona Florence
    Frances Francesca Françoise Franziska Gabriela Gabriele Giulia Gloria Grace Greta Hannah Heather Heike Helen Helena Hélène
    Ines Inés Ingrid Irene Isabel Isabella Isabelle Jacqueline Jane Janet Jasmin Jennifer Jessica Joan Johanna Josefina Joyce
    Juana Judith Julia Julie Juliette Karen Karin Katharina Katherine Kathleen Katja Katrin Kelly Kimberly Laura Lauren Layla Lea
    Leila Lena Léa Linda Lisa Lucía Lucie Lucy Luisa Magdalena Manon Margaret Margarita Maria María Marie Marina Marion Marta
    Martina Mary Mathilde Megan Melanie Melissa Mercedes Mia Michelle Mónica Monika Monique Nadia Nancy Natalia Nathalie Nicole
    Nina Nora Olga Olivia Pamela Patricia Paula Pauline Petra Pilar Priya Rachel Raquel Rebecca Renate Rita Rosa Rosario Ruth
    Sabine Samantha Sandra Sara Sarah Silvia Simone Sofia Sofía Sonia Sophia Sophie Stefanie Stephanie Susan Susanne Sylvie Teresa
    Theresa Ursula Valentina Valérie Vanessa Vera Veronica Victoria Virginia Virginie Yasmin Yolanda Yvonne Zoe
    Adaeze Aditi Agnieszka Aiko Akiko Amara Ananya Anjali Anneli Asha Ayşe Aylin Bożena Britta Camila Chiyo Deepika Dilek
    Divya Elif Emine Ewa Fatma Freya Gunilla Hanako Hatice Indira Ingeborg Jadwiga Jana Joanna Kamala Karolina Katarzyna Kavita Keiko
    Khadija Kirsten Lakshmi Leticia Liv Lucia Małgorzata Mariam Mei Meera Merve Michiko Naomi Neha Ngozi Noor Penelope Penélope Pooja
    Radha Rania Ritu Sakura Salma Serena Shreya Sigrid Signe Sunita Svetlana Tatiana Thandiwe Wanjiru Ximena Yetunde Yoko Yuki Zainab
    Zeynep Zofia Zuzana""",
    """Aaron Abdul Abdullah Adam Adrian Ahmed Alain Alan Albert Alberto Alejandro Alex Alexander Alexandre Alfonso Alfred Ali
    Álvaro Anderson Andreas Andrés Andrew Angelo Anthony Antoine Anton Antonio Armando Arnaud Arthur Arturo Axel Benjamin Bernard
    Bernd Bill Bob Boris Brian Bruno Carl Carlos Charles Chris Christian Christoph Christopher Claude Clément Craig Daniel David
    Dennis Didier Diego Dieter Dominik Donald Douglas Édouard Eduardo Edward Emil Emilio Emmanuel Enrique Eric Erik Ernesto Ernst
    Étienne Eugene Fabian Felipe Felix Fernando Florian Francesco Francis Francisco François Frank Franz Fred Frédéric Friedrich
    Gabriel Gary Geoffrey George Georg Gérard Gerhard Giovanni Giuseppe Gonzalo Gregory Guillaume Guillermo Günter Gustav Hans
    Harold Harry Hassan Heinrich Helmut Henri Henry Herbert Hermann Horst Hugo Hussein Ian Ibrahim Ignacio Igor Isaac Ivan Jack
    Jacob Jacques Jaime James Jan Jason Javier Jean Jeff Jeffrey Jens Jeremy Jérôme Jerry Jesús Jim Joachim Joe Joel Johann
    Johannes John Jonas Jonathan Jorge José Jose Joseph Joshua Juan Jules Julian Julien Julio Jürgen Justin Karl Keith Kenneth Kevin
    Khalid Klaus Kurt Larry Lars Laurent Leo Leon Leonardo Louis Luca Lucas Luis Lukas Manuel Marc Marcel Marco Marcos Mario Mark
    Markus Martin Mathieu Matthew Matthias Maurice Max Maximilian Michael Michel Miguel Mohamed Mohammad Mohammed Muhammad Mustafa
    Nathan Nicholas Nicolas Niklas Noah Norbert Oliver Olivier Omar Oscar Otto Pablo Pascal Patrick Paul Pedro Peter Philip Philipp
    Philippe Pierre Rafael Rainer Rajesh Ralph Ramón Raúl Raymond Rémi René Ricardo Richard Robert Roberto Roger Roland Ronald
    Rubén Rudolf Ryan Salvador Samuel Santiago Scott Sean Sebastian Sébastien Sergio Simon Stefan Stephan Stephen Steve Steven Sven
    Theodore Thierry Thomas Tim Timothy Tobias Tom Uwe Victor Vincent Walter Werner William Wolfgang Xavier Yusuf Yves
    Abebe Ajay Akira Amit Anand Anil Arjun Arjen Arvind Ashok Babajide Barack Björn Bartosz Bogdan Chinedu Chidi Deepak Dmitri
    Emeka Emre Erling Farid Femi Gustavo Haruki Haruto Hamid Hiroshi Hiroto Håkan Imran Ismail Jakub Jarosław Javed Jiro Joao João
    Joaquín Kareem Karim Kazuo Kemal Kenji Kofi Krzysztof Kwame Lionel Ludwig Magnus Mahmoud Marek Mehmet Mikhail Murat Narendra Nelson
    Nikolai Nikola Olaf Olumide Orhan Pavel Piotr Prakash Rahul Raj Rashid Ravi Recep Rohan Rohit Sanjay Satoshi Sergei Shinji Sunil Suresh
    Søren Takashi Takeshi Tariq Tomasz Tomás Torsten Vijay Vikram Vladimir Wei Winston Wojciech Xi Yasser Yuri Zbigniew Zoltán Đorđe Özgür""",
    """Александра Алина Алла Анастасия Анна Валентина Валерия Вера Вероника Виктория Галина Дарья Евгения Екатерина Елена
    Елизавета Зоя Инна Ирина Кристина Ксения Лариса Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Ольга
    Полина Раиса Светлана София Тамара Татьяна Ульяна Юлия Яна""",
    """Александр Алексей Анатолий Андрей Антон Аркадий Артём Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир
    Владислав Вячеслав Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Лев Леонид
    Максим Михаил Никита Николай Олег Павел Пётр Роман Руслан Семён Сергей Станислав Степан Тимур Фёдор Юрий Ярослав""",
))
NAME_LIST = {name: names for names in GIVEN_NAMES for name in names}

CASED = [chr(code) for code in range(0x41, 0x590)]
UPPER = f"[{''.join(letter for letter in CASED if letter.isupper())}]"
LOWER = f"[{''.join(letter for letter in CASED if letter.islower())}]"
WORD = rf"(?:{UPPER}{LOWER}+|{UPPER}(?=['’]{UPPER}))(?:[-'’]?{UPPER}{LOWER}+)*"
PARTICLES = r"(?:(?:van|von|der|den|de|del|della|di|da|do|dos|du|la|le|ten|ter|zu|bin|ibn|al|el|y|e) |(?:al|el)-|d['’])"
SURNAME = rf"{PARTICLES}{{0,3}}{WORD}"
WHOLE = rf"(?:(?:{UPPER}\.[ ]?|{WORD}[ ]){{0,3}}{SURNAME})"
ANY_SCRIPT = r"[^\W\d_]+(?:[-'’ ·・][^\W\d_]+){0,3}"         # where letters have no case, only the context tells
GIVEN = "|".join(f"{first}(?:{'|'.join(sorted((name[1:] for name in names), key=len, reverse=True))})"
                 for first, names in groupby(sorted(NAME_LIST), key=lambda name: name[0]))

NAME_PATTERNS = tuple(map(re.compile, (
    rf"\b((?={UPPER})(?:{GIVEN})\b(?:-{WORD})?(?: {UPPER}\.| (?:{GIVEN})\b(?= {UPPER})){{0,3}} {SURNAME}(?: (?:y )?{WORD})?)\b",
    rf"\b(?!U\. ?[SKN]\.|[DN]\. ?[CY]\.)((?:[A-ZÅÉÖØА-Я]\. ?){{2,3}}{WORD})\b",
    rf"\b(?:Mr|Mrs|Ms|Miss|Dr|Prof|Sir|Herrn?|Frau|Monsieur|Madame|Mme|Mlle|Señora?|Sra?|Don|Doña|Господин|Госпожа|г-н|г-жа)"
    rf"\.? (?:(?:Dr|Prof)\. )?({WHOLE})\b",
    rf"\b(?:Dear|Hi|Hello|Hey|Liebe[r]?|Hallo|Ch[eè]re?|Bonjour|Salut|Querid[oa]|Estimad[oa]|Hola|Уважаем(?:ый|ая)|Дорог(?:ой|ая)"
    rf"|Привет,?) (?!(?:Sir|Madam|All|Team|World|Customer|Friends?|Everyone|Mr|Mrs|Ms|Dr|Herr|Frau)\b)({WHOLE})(?=[,!\n])",
    rf"(?m)^[ \t]*(?i:(?:full |first |last |customer |contact )?name|author|contact|vorname|nachname|nom|prénom|nombre|apellidos?|имя|фамилия"
    rf"|фио|όνομα|الاسم|שם|नाम|姓名|氏名|名前|이름|성명)[ \t]*[:：][ \t]*({ANY_SCRIPT})(?=[ \t]*(?:$|[,;.(<|]))",
    rf"(?:[Rr]egards|[Ss]incerely|[Cc]heers|Best wishes|Grüßen?|[Cc]ordialement|[Ss]aludos|[Aa]tentamente|С уважением)[,.!]?[ \t]*\n\s*"
    rf"({WHOLE})[ \t]*(?:$|\n)",
)))
