"""Plain-Python models of the write operators, for comparison in tests.

Each model handles requests exactly as the rules describe, with dicts and
loops: the batch models judge every request against the tables before the
batch, the serial models one at a time against live state.
"""

from __future__ import annotations

from collections import defaultdict

LIMIT = 50


def _student_state(students):
    known, housed, held = set(), set(), set()
    for s in students:
        known.add(s["stu_id"])
        if s["dorm_id"] is not None:
            housed.add(s["stu_id"])
            held.add((s["stu_id"], s["dorm_id"]))
    return known, housed, held


def assign_dormitory_batch(students, rooms, requests):
    known, housed, held = _student_state(students)
    room = {r["dorm_id"]: r for r in rooms}
    first_of = {}
    prior = defaultdict(int)
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        s, d = r["stu_id"], r["dorm_id"]
        if s is None or s not in known:
            st = "UNKNOWN_STUDENT"
        elif (s, d) in held:
            st = "ALREADY_HERE"
        elif s in housed:
            st = "ALREADY_ELSEWHERE"
        elif s in first_of:
            st = "DEFERRED"
        else:
            first_of[s] = r["seq"]
            info = room.get(d) if d is not None else None
            if info is None or info["capacity"] is None or info["residents"] is None or (
                info["residents"] + prior[d] >= info["capacity"]
            ):
                st = "FULL"
            else:
                st = "ASSIGNED"
            prior[d] += 1
        out[r["seq"]] = st
    return out


def assign_dormitory_serial(students, rooms, requests):
    known, housed, held = _student_state(students)
    rooms_of = defaultdict(set)
    for s, d in held:
        rooms_of[s].add(d)
    residents = {r["dorm_id"]: r["residents"] for r in rooms}
    capacity = {r["dorm_id"]: r["capacity"] for r in rooms}
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        s, d = r["stu_id"], r["dorm_id"]
        if s is None or s not in known:
            st = "UNKNOWN_STUDENT"
        elif d in rooms_of[s]:
            st = "ALREADY_HERE"
        elif rooms_of[s]:
            st = "ALREADY_ELSEWHERE"
        elif d is None or d not in capacity or capacity[d] is None or residents[d] is None or residents[d] >= capacity[d]:
            st = "FULL"
        else:
            st = "ASSIGNED"
            residents[d] += 1
            rooms_of[s].add(d)
        out[r["seq"]] = st
    return out, residents


def _sections(sections):
    courses, heads = defaultdict(set), {}
    for c in sections:
        courses[c["class_id"]].add(c["course_id"])
        h, prev = c["headcount"], heads.get(c["class_id"])
        if h is not None:
            heads[c["class_id"]] = h if prev is None else max(prev, h)
        else:
            heads.setdefault(c["class_id"], None)
    course = {k: next(iter(v)) for k, v in courses.items() if len(v) == 1}
    return course, heads


def enroll_batch(students, sections, scores, requests):
    course, heads = _sections(sections)
    known = {s["stu_id"] for s in students}
    taken = {(e["stu_id"], e["course_id"]) for e in scores}
    first, prior, out = set(), defaultdict(int), {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        s, k = r["stu_id"], r["class_id"]
        c = course.get(k)
        if c is None:
            out[r["seq"]] = "UNKNOWN_CLASS"
            continue
        eligible = s in known and (s, c) not in taken
        if eligible and (s, c) in first:
            out[r["seq"]] = "DEFERRED"
            continue
        h = heads.get(k)
        full = h is not None and h + prior[k] >= LIMIT
        if eligible:
            first.add((s, c))
            prior[k] += 1
        if full:
            st = "FULL"
        elif (s, c) in taken:
            st = "ALREADY_ENROLLED"
        elif s not in known:
            st = "UNKNOWN_STUDENT"
        else:
            st = "ENROLLED"
        out[r["seq"]] = st
    return out


def enroll_serial(students, sections, scores, requests):
    course, heads = _sections(sections)
    known = {s["stu_id"] for s in students}
    taken = {(e["stu_id"], e["course_id"]) for e in scores}
    heads = dict(heads)
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        s, k = r["stu_id"], r["class_id"]
        c = course.get(k)
        if c is None:
            st = "UNKNOWN_CLASS"
        elif heads.get(k) is not None and heads[k] >= LIMIT:
            st = "FULL"
        elif (s, c) in taken:
            st = "ALREADY_ENROLLED"
        elif s not in known:
            st = "UNKNOWN_STUDENT"
        else:
            st = "ENROLLED"
            taken.add((s, c))
            if heads.get(k) is not None:
                heads[k] += 1
        out[r["seq"]] = st
    return out


def admit(students, rooms, admissions, capped, serial):
    on_file = {s["stu_id"] for s in students}
    residents = {r["dorm_id"]: r["residents"] for r in rooms}
    capacity = {r["dorm_id"]: r["capacity"] for r in rooms}
    first, prior, out = set(), defaultdict(int), {}
    for a in sorted(admissions, key=lambda a: a["seq"]):
        s, d = a["stu_id"], a["dorm_id"]
        if s in on_file:
            st = "DUPLICATE_STUDENT"
        elif d is not None and d not in capacity:
            st = "UNKNOWN_DORM"
        elif not serial and s in first:
            st = "DEFERRED"
        else:
            if not serial:
                first.add(s)
            used = 0 if serial else prior[d]
            full = capped and d is not None and (
                capacity[d] is None or residents[d] is None or residents[d] + used >= capacity[d]
            )
            if not serial:
                prior[d] += 1
            if full:
                st = "FULL"
            else:
                st = "ADMITTED"
                if serial:
                    on_file.add(s)
                    if d is not None and residents[d] is not None:
                        residents[d] += 1
        out[a["seq"]] = st
    return out


def register_batch(sections, employees, courses, requests, serial=False):
    stored = {}
    for c in sections:
        h = c["headcount"]
        if c["class_id"] not in stored or (h is not None and (stored[c["class_id"]] is None or h > stored[c["class_id"]])):
            stored[c["class_id"]] = h if c["class_id"] not in stored or h is not None else stored[c["class_id"]]
    staff = {e["emp_id"] for e in employees}
    known_courses = {c["course_id"] for c in courses}
    created, out = {}, {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        k = r["class_id"]
        if k is None:
            out[r["seq"]] = ("MISSING_ID", None)
        elif k in stored:
            out[r["seq"]] = ("EXISTING", stored[k])
        elif serial and k in created:
            out[r["seq"]] = ("EXISTING", None)
        elif r["teacher_id"] not in staff:
            out[r["seq"]] = ("UNKNOWN_TEACHER", None)
        elif r["course_id"] is None or r["course_id"] not in known_courses:
            out[r["seq"]] = ("UNKNOWN_COURSE", None)
        elif k in created:
            out[r["seq"]] = ("DEFERRED", None)
        else:
            created[k] = r["seq"]
            out[r["seq"]] = ("CREATED", None)
    return out


def _courses_of_sections(sections):
    courses = defaultdict(set)
    for c in sections:
        courses[c["class_id"]].add(c["course_id"])
    return courses


def _apply_deltas(sections, deltas):
    out = []
    for c in sections:
        row = dict(c)
        if row["headcount"] is not None:
            row["headcount"] += deltas.get(row["class_id"], 0)
        out.append(row)
    return out


def transfer_counts(sections, scores, requests):
    by_course = defaultdict(set)
    for c in sections:
        by_course[c["course_id"]].add(c["class_id"])
    courses_of = defaultdict(set)
    for e in scores:
        courses_of[e["stu_id"]].add(e["course_id"])
    known = {c["class_id"] for c in sections}
    out, deltas = {}, defaultdict(int)
    for r in requests:
        current = set()
        for course in courses_of.get(r["stu_id"], ()):
            current |= by_course.get(course, set())
        if len(current) >= 2:
            out[r["seq"]] = (None, "AMBIGUOUS")
            continue
        old = next(iter(current)) if current else None
        out[r["seq"]] = (old, "TRANSFERRED")
        if old is not None:
            deltas[old] -= 1
        if r["class_id"] in known:
            deltas[r["class_id"]] += 1
    return out, _apply_deltas(sections, deltas)


def transfer_enrollment(sections, scores, requests):
    courses = _courses_of_sections(sections)
    course = {k: next(iter(v)) for k, v in courses.items() if len(v) == 1}
    taken = {(e["stu_id"], e["course_id"]) for e in scores}
    first, out, deltas, moves = set(), {}, defaultdict(int), []
    for r in sorted(requests, key=lambda r: r["seq"]):
        s, old, new = r["stu_id"], course.get(r["from_class_id"]), course.get(r["class_id"])
        if old is None or new is None:
            st = "UNKNOWN_CLASS"
        elif (s, old) not in taken:
            st = "NOT_ENROLLED"
        elif old != new and (s, new) in taken:
            st = "ALREADY_ENROLLED"
        elif s in first:
            st = "DEFERRED"
        else:
            first.add(s)
            st = "TRANSFERRED"
            deltas[r["from_class_id"]] -= 1
            deltas[r["class_id"]] += 1
            if old != new:
                moves.append((s, old, new))
        out[r["seq"]] = st
    dropped = {(s, old) for s, old, _ in moves}
    new_scores = [e for e in scores if (e["stu_id"], e["course_id"]) not in dropped]
    new_scores += [{"course_id": new, "stu_id": s, "score": None} for s, _, new in moves]
    return out, new_scores, _apply_deltas(sections, deltas)


def enroll_and_transfer(sections, students, enrollment, requests):
    """Outcomes, final (class_id, stu_id) rows and final headcounts, one request at a time."""
    course, heads = _sections(sections)
    heads = dict(heads)
    known = {s["stu_id"] for s in students}
    pairs = [[p["class_id"], p["stu_id"]] for p in enrollment]
    sits = defaultdict(set)
    rows_of = defaultdict(list)
    for p in pairs:
        sits[p[1]].add(p[0])
        rows_of[p[1]].append(p)
    moved = defaultdict(int)
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        s, k, old = r["stu_id"], r["class_id"], r["from_class_id"]
        c = course.get(k)
        in_course = {x for x in sits[s] if course.get(x) == c} if s is not None else set()
        if r["action"] == "enroll":
            if c is None:
                st = "UNKNOWN_CLASS"
            elif heads[k] is not None and heads[k] + moved[k] >= LIMIT:
                st = "FULL"
            elif in_course:
                st = "ALREADY_ENROLLED"
            elif s not in known or s is None:
                st = "UNKNOWN_STUDENT"
            else:
                st = "ENROLLED"
                pairs.append([k, s])
                rows_of[s].append(pairs[-1])
                sits[s].add(k)
                moved[k] += 1
        elif c is None or course.get(old) is None:
            st = "UNKNOWN_CLASS"
        elif s is None or old not in sits[s]:
            st = "NOT_ENROLLED"
        elif in_course - {old}:
            st = "ALREADY_ENROLLED"
        else:
            st = "TRANSFERRED"
            for p in rows_of[s]:
                if p[0] == old:
                    p[0] = k
            sits[s].discard(old)
            sits[s].add(k)
            moved[old] -= 1
            moved[k] += 1
        out[r["seq"]] = st
    return out, [tuple(p) for p in pairs], _apply_deltas(sections, moved)
