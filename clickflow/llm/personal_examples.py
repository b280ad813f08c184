"""Small labelled table for the personal-data tagger; all people and numbers are made up.

``[kind text]`` marks a span.  Lines without a mark show numbers and words that
look alike but are harmless, running text, and text with stray signs.  Plain addresses
are not marked, since patterns find them.
"""

EXAMPLES = """
write to [email jane dot roe at mail dot example dot com] for the keys
my address is [email sam (at) post.example.org] and I reply at night
contact [email r.lang [at] uni.example.net] about the seminar
mail [email old_tom at example dot org] if the door is locked
reach us: [email info (at) shop (dot) example (dot) com] or by letter
send it to [email kim99 @ example.com] before noon
[email nora at example.org]
Write to [email Nora At Example.Org] today
the keys are with [email Ben at Example.com] until noon
[email ida [at] example.org]
you can ask [email lea.b AT web DOT example DOT de] for a copy
schreib an [email post at amt dot example dot de] oder komm vorbei
escribe a [email luz (at) casa.example.es] mañana
the list owner is [email max -at- list.example.org] since May
call [phone (415) 555-0132] after six
phone: [phone 212-555-0187] ask for Ann
his number is [phone 646.555.0119] at work
ring [phone 555 867 5309] or come by
tel. [phone 020 7946 0958] daily from nine
fax [phone 030/555 0144] please
mobile [phone 07700 900123] text only
call me at [phone (212) 555 0150] tomorrow
Telefon [phone 089-555-0171] im Büro
téléphone [phone 01 55 50 12 34] le matin
you can phone [phone (303) 555.0108] until late
appelle le [phone 06.55.50.98.76] ce soir
we met at 10 and left at 11
see you at noon dot dot dot
the dot at the end of the line was red
he looked at example 12 on page 415
section 4.2.1 has 212 rows and 5550 cells
on 2024-03-15 at 10:30 we had 42 guests
order 5550132 was sent on 12/05/2023
room 415 has 20 seats and 7 lamps
the score was 21 - 19 in 1998
invoice 2023-0415-77 is due in 30 days
pages 100-120 and 300-345 are missing
version 10.4.12 build 55501 is out
1 000 000 people live in 12 towns
between 1990 and 2005 it grew by 3.5 per cent
token = 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b
id 8843 2210 has no owner
a 3 b 4 c 5 d 6 e 7
it costs 19.99 at the shop and 24.50 at home
the code 4821 opens gate 7
5 of 12 at best and 3 at worst
4539578763621486 is on the slip
reading 120.55 80.20 61.75 at rest
look @ this or @ that
he is the @home type and she is not
1. first 2. second 3. third
the 555 series and the 867 line stay in stock
The rain had stopped. We went out, and the street was empty. At noon it rained again.
He came late. Nobody minded. "Sit down," she said. The soup was cold; the bread was not.
Das Haus steht leer. Im Garten wächst Gras, und der Zaun ist alt. Niemand kommt.
Der Zug hält hier nicht. Er fährt weiter.
Il pleut. La rue est vide, et le marché est fermé. On rentre.
La casa es vieja. El perro duerme, y la puerta está abierta. Nadie llama.
Yes. No. Perhaps. Ask again. It is late. So what? Go on! Why not?
name | place | date | Anna | Bonn | May | Paul | Rome | June |
the house%%% was&&& old.*** We### left$$$ it&&& at*** night,%%% and### never&&& came.$$$ Then&&& it*** fell
Old*[** houses&&& have%%% thin### walls.*** Winter$$$ came]### early%%%
call [phone (415) 555-0132]*** after&&& six%%% or### come$$$ by&&& later
the number%%% is### [phone (212) 555-0178]%%% and&&& the*** door.$$$ Is### open
ring&&& [phone (303) 555-0119]&&& on*** Monday.%%% Thanks$$$
mail jane.roe12@post.example.com today. She answers at once. Then wait.
the host 10.20.30.40 is down. Another one, 10.20.30.41, is up!
""".strip().splitlines()
